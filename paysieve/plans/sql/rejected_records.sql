-- Staged records that warehouse cleaning removes.
SELECT * EXCLUDE (load_batch_id, ingestion_dt, transaction_datetime, is_sound, tie_rank, recency),
       CASE WHEN recency > 1 THEN 'duplicate'
            WHEN transaction_datetime IS NULL THEN 'invalid_timestamp'
            ELSE 'invalid_amount' END AS reject_reason
FROM $staged_records
WHERE recency > 1 OR NOT is_sound
