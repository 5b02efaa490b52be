-- Clean transactions with attributes as the dimensions give them.
SELECT transaction_id, transaction_amount, fraud_label, transaction_datetime, transaction_date, transaction_year,
       transaction_month, customer_id, account_age_days, previous_fraud_flag, customer_region, is_international,
       merchant_category, device_id, channel, payment_method
FROM $clean_facts
LEFT JOIN $time_members USING (transaction_datetime)
LEFT JOIN $customer_members USING (customer_id)
LEFT JOIN $merchant_members USING (merchant_id)
