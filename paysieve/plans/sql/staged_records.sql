-- Staged records, each with its place among its transaction's versions, newest first.
SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_datetime DESC, tie_rank) AS recency
FROM $all_records
WHERE load_batch_id = 1
