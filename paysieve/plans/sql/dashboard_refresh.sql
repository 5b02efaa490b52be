-- The executive overview per day and overall.
SELECT transaction_date,
       count(*) AS total_txns,
       count(*) FILTER (fraud_label = 1) AS fraud_txns,
       CAST((20000 * fraud_txns + total_txns) // nullif(2 * total_txns, 0) * 0.01 AS DECIMAL(10,2)) AS fraud_rate_pct,
       coalesce(sum(transaction_amount) FILTER (fraud_label = 1), 0) AS fraud_loss,
       count(*) FILTER (risk_band = 'High') AS high_risk_txns,
       CAST((20000 * high_risk_txns + total_txns) // nullif(2 * total_txns, 0) * 0.01 AS DECIMAL(10,2))
           AS high_risk_pct
FROM $banded_scores
GROUP BY ROLLUP (transaction_date)
