-- The twelve features of every clean transaction.
SELECT transaction_id, customer_id, transaction_datetime, transaction_amount, fraud_label, time_since_last_txn,
       CAST(time_since_last_txn <= 600 AS INTEGER) AS count_last_10min,
       CAST(time_since_last_txn <= 3600 AS INTEGER) AS txn_count_1h,
       CAST(time_since_last_txn <= 86400 AS INTEGER) AS txn_count_24h,
       avg_amount_7d, max_amount_24h,
       CAST(hour(transaction_datetime) AS INTEGER) AS txn_hour,
       CAST(isodow(transaction_datetime) - 1 AS INTEGER) AS txn_day,
       CAST(txn_day >= 5 AS INTEGER) AS is_weekend,
       CASE WHEN merchant_category IS NOT NULL THEN avg(fraud_label) OVER (PARTITION BY merchant_category) END
           AS merchant_fraud_rate,
       new_device_flag, geo_switch_flag
FROM $history_features
WHERE scope = 'staged'
