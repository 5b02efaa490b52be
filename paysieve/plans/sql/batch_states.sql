-- The clean table as it stands after each batch.
SELECT state_batch_id,
       transaction_id, customer_id, transaction_datetime, transaction_amount, currency, merchant_id,
       merchant_category, payment_method, channel, device_type, device_id, ip_address,
       CASE WHEN customer_age BETWEEN 18 AND 100 THEN customer_age END AS customer_age, customer_region,
       account_age_days, is_international, previous_fraud_flag, fraud_label,
       load_batch_id
FROM (SELECT DISTINCT load_batch_id AS state_batch_id FROM $all_records)
JOIN $all_records ON load_batch_id <= state_batch_id
QUALIFY is_sound AND row_number() OVER (
    PARTITION BY state_batch_id, transaction_id ORDER BY transaction_datetime DESC, load_batch_id DESC, tie_rank) = 1
