-- Ids with conflicting attributes, and rows that lack a required key.
WITH clean AS $curated_clean,
ids AS (
    SELECT 'customer' AS dimension, customer_id AS business_key,
           count(DISTINCT (customer_age, account_age_days, previous_fraud_flag)) AS versions, count(*) AS row_count
    FROM clean GROUP BY customer_id
    UNION ALL
    SELECT 'merchant', merchant_id, count(DISTINCT [merchant_category]), count(*) FROM clean GROUP BY merchant_id
    UNION ALL
    SELECT 'device', device_id, count(DISTINCT (device_type, ip_address)), count(*) FROM clean GROUP BY device_id
    UNION ALL
    SELECT 'geo', NULL, NULL, count(*) FROM clean WHERE customer_region IS NULL
    UNION ALL
    SELECT 'channel', NULL, NULL, count(*) FROM clean WHERE channel IS NULL OR payment_method IS NULL
)
SELECT dimension, 'conflict' AS problem, business_key, versions, row_count
FROM ids WHERE business_key IS NOT NULL AND versions > 1
UNION ALL
SELECT dimension, 'missing', NULL, NULL, row_count FROM ids WHERE business_key IS NULL AND row_count > 0
