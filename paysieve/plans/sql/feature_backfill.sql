-- Transactions whose history features are new or differ once the deliveries are pooled in.
WITH features AS $history_features
SELECT later.transaction_id, CASE WHEN earlier.scope IS NULL THEN 'new' ELSE 'changed' END AS status,
       later.customer_id, later.time_since_last_txn, later.avg_amount_7d, later.max_amount_24h,
       later.new_device_flag, later.geo_switch_flag
FROM (SELECT * FROM features WHERE scope = 'pooled') later
LEFT JOIN (SELECT * FROM features WHERE scope = 'staged') earlier
    ON later.transaction_id IS NOT DISTINCT FROM earlier.transaction_id
WHERE earlier.scope IS NULL
   OR later.time_since_last_txn <> earlier.time_since_last_txn
   OR later.trailing_total * earlier.trailing_rows <> earlier.trailing_total * later.trailing_rows
   OR later.max_amount_24h <> earlier.max_amount_24h
   OR later.new_device_flag <> earlier.new_device_flag
   OR later.geo_switch_flag <> earlier.geo_switch_flag
