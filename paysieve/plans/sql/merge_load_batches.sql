-- The clean table after the last batch.
SELECT * EXCLUDE (state_batch_id)
FROM $batch_states
WHERE state_batch_id = (SELECT coalesce(max(load_batch_id), 1) FROM txn_batches)
