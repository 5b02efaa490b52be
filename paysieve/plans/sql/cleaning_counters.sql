-- What cleaning for modelling takes in, finds faulty and keeps.
SELECT coalesce(batch_rows, 0) AS raw_rows,
       coalesce(invalid_timestamp, 0) AS invalid_timestamp_rows,
       coalesce(invalid_amount, 0) AS invalid_amount_rows,
       coalesce(duplicate_id, 0) AS duplicate_transaction_id_rows,
       clean_rows
FROM (SELECT 1 AS load_batch_id, count(*) AS clean_rows FROM $clean_export)
LEFT JOIN $quality_counts USING (load_batch_id)
