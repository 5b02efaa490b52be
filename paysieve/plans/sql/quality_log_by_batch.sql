-- Each delivery's quality results, one row per rule.
SELECT load_batch_id, rule_name, ingestion_dt, batch_rows, failed_count
FROM $quality_counts
UNPIVOT (failed_count FOR rule_name IN (invalid_timestamp, invalid_amount, invalid_age, duplicate_id, missing_keys))
WHERE load_batch_id > 1
