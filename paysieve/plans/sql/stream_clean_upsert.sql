-- The clean export's rows in the clean table's columns.
SELECT transaction_id, customer_id, transaction_datetime, transaction_amount, currency, merchant_id,
       merchant_category, payment_method, channel, device_type, device_id, ip_address, customer_age,
       customer_region, account_age_days, is_international, previous_fraud_flag, fraud_label
FROM $clean_export
