-- Staged records as batch 1 and delivered ones, with the parsed time and their rank in a tie.
SELECT *,
       CASE WHEN regexp_full_match(transaction_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND transaction_timestamp NOT LIKE '0000%'
            THEN TRY_CAST(transaction_timestamp AS TIMESTAMP) END AS transaction_datetime,
       coalesce(transaction_datetime IS NOT NULL AND transaction_amount > 0, false) AS is_sound,
       row_number() OVER (ORDER BY
           transaction_id DESC, customer_id DESC, transaction_timestamp DESC, transaction_amount DESC,
           currency DESC, merchant_id DESC, merchant_category DESC, payment_method DESC, channel DESC,
           device_type DESC, device_id DESC, ip_address DESC, customer_age DESC, customer_region DESC,
           account_age_days DESC, is_international DESC, previous_fraud_flag DESC, fraud_label DESC) AS tie_rank
FROM (SELECT *, CAST(1 AS BIGINT) AS load_batch_id FROM stg_transactions UNION ALL BY NAME SELECT * FROM txn_batches)
