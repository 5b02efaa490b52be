-- The staged load's quality results, one row per rule.
SELECT 1 AS qc_run_id,
       unnest(['invalid_timestamp', 'invalid_amount', 'invalid_age', 'duplicate_id', 'missing_keys', 'clean_rows'])
           AS rule_name,
       coalesce(unnest([invalid_timestamp, invalid_amount, invalid_age, duplicate_id, missing_keys, clean_rows]), 0)
           AS failed_count
FROM (SELECT 1 AS load_batch_id, count(*) AS clean_rows FROM $curated_clean)
LEFT JOIN $quality_counts USING (load_batch_id)
