-- The 50 largest raw records.
SELECT CAST(row_number() OVER (ORDER BY
           transaction_amount DESC, transaction_id NULLS FIRST, customer_id NULLS FIRST,
           transaction_timestamp NULLS FIRST, channel NULLS FIRST, customer_region NULLS FIRST,
           merchant_category NULLS FIRST, is_international NULLS FIRST, previous_fraud_flag NULLS FIRST,
           fraud_label NULLS FIRST) AS INTEGER) AS position,
       transaction_id, customer_id, transaction_timestamp, transaction_amount, channel, customer_region,
       merchant_category, is_international, previous_fraud_flag, fraud_label
FROM stg_transactions
QUALIFY position <= 50
