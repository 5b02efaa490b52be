-- The upserted customer dimension without its surrogate key.
SELECT customer_id, CASE WHEN customer_age BETWEEN 18 AND 100 THEN customer_age END AS customer_age,
       account_age_days, previous_fraud_flag, transaction_datetime AS last_seen,
       min(load_batch_id) OVER (PARTITION BY customer_id) AS first_batch_id
FROM $all_records
WHERE is_sound AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY transaction_datetime DESC, load_batch_id DESC, tie_rank) = 1
