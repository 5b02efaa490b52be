-- Transactions kept for modelling whose newest record is not sound.
SELECT kept.transaction_id, kept.transaction_datetime AS kept_datetime, kept.transaction_amount AS kept_amount,
       newest.transaction_datetime AS newest_datetime, newest.transaction_amount AS newest_amount
FROM $clean_export kept
JOIN $staged_records newest ON kept.transaction_id IS NOT DISTINCT FROM newest.transaction_id
WHERE newest.recency = 1 AND NOT newest.is_sound
