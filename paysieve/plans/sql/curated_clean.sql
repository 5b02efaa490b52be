-- Each transaction's newest record, if it is sound.
SELECT transaction_id, customer_id, transaction_datetime, transaction_amount, currency, merchant_id,
       merchant_category, payment_method, channel, device_type, device_id, ip_address,
       CASE WHEN customer_age BETWEEN 18 AND 100 THEN customer_age END AS customer_age, customer_region,
       account_age_days, is_international, previous_fraud_flag, fraud_label,
       'FraudCSV' AS source_system, load_batch_id
FROM $staged_records
WHERE recency = 1 AND is_sound
