-- Each transaction's newest sound record.
SELECT * EXCLUDE (load_batch_id, ingestion_dt, is_sound, tie_rank, recency)
         REPLACE (CASE WHEN customer_age BETWEEN 18 AND 100 THEN customer_age END AS customer_age)
FROM $staged_records
WHERE is_sound
QUALIFY recency = min(recency) OVER (PARTITION BY transaction_id)
