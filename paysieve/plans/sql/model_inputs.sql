-- The predictors as doubles, with 0 for anything that is not a finite number.
WITH numerals AS (
    SELECT clean.transaction_id, clean.fraud_label,
           transaction_timestamp, clean.transaction_amount, currency, merchant_category, payment_method,
           channel, device_type, customer_age, customer_region, account_age_days, is_international,
           previous_fraud_flag, txn_count_1h, txn_count_24h, avg_amount_7d, max_amount_24h, txn_hour, txn_day,
           is_weekend, merchant_fraud_rate, new_device_flag, geo_switch_flag, time_since_last_txn,
           count_last_10min, txn_day AS txn_dayofweek
    FROM $clean_export clean
    JOIN $feature_matrix features ON clean.transaction_id IS NOT DISTINCT FROM features.transaction_id
),
numbers AS (
    SELECT transaction_id, fraud_label,
           TRY_CAST(regexp_extract(CAST(COLUMNS(* EXCLUDE (transaction_id, fraud_label)) AS VARCHAR),
                                   '\A *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *\z', 1) AS DOUBLE)
    FROM numerals
)
SELECT transaction_id, fraud_label,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (transaction_id, fraud_label)))
            THEN COLUMNS(* EXCLUDE (transaction_id, fraud_label)) ELSE 0 END
FROM numbers
