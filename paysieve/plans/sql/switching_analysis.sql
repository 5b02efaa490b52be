-- Fraud measures by new device and change of region.
SELECT new_device_flag, geo_switch_flag,
       count(*) AS total_txns,
       count(*) FILTER (fraud_label = 1) AS fraud_txns,
       CAST((20000 * fraud_txns + total_txns) // nullif(2 * total_txns, 0) * 0.01 AS DECIMAL(10,2)) AS fraud_rate_pct,
       coalesce(sum(transaction_amount) FILTER (fraud_label = 1), 0) AS fraud_loss
FROM $feature_matrix
GROUP BY new_device_flag, geo_switch_flag
