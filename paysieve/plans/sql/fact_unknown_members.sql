-- Clean facts with at least one failed lookup.
SELECT transaction_id,
       concat_ws(',',
                 CASE WHEN customer_id IS NULL THEN 'customer' END,
                 CASE WHEN customer_region IS NULL THEN 'geo' END,
                 CASE WHEN merchant_id IS NULL THEN 'merchant' END,
                 CASE WHEN device_id IS NULL THEN 'device' END,
                 CASE WHEN channel IS NULL THEN 'channel' END) AS unknown_dimensions,
       transaction_amount, fraud_label
FROM $clean_facts
WHERE unknown_dimensions <> ''
