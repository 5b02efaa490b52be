-- Failures of each quality rule per batch.
SELECT load_batch_id, max(ingestion_dt) AS ingestion_dt, count(*) AS batch_rows,
       count(*) FILTER (transaction_datetime IS NULL) AS invalid_timestamp,
       count(*) FILTER (transaction_amount IS NULL OR transaction_amount <= 0) AS invalid_amount,
       count(*) FILTER (customer_age IS NULL OR customer_age NOT BETWEEN 18 AND 100) AS invalid_age,
       count(*) - count(DISTINCT [transaction_id]) AS duplicate_id,
       count(*) FILTER (customer_id IS NULL OR merchant_id IS NULL OR device_id IS NULL) AS missing_keys
FROM $all_records
GROUP BY load_batch_id
