-- Fraud measures for every prefix of the drill-down path.
SELECT CAST(depth AS INTEGER) AS depth,
       if(depth >= 1, risk_band, NULL) AS risk_band,
       if(depth >= 2, customer_region, NULL) AS customer_region,
       if(depth >= 3, merchant_category, NULL) AS merchant_category,
       if(depth >= 4, channel, NULL) AS channel,
       count(*) AS total_txns,
       count(*) FILTER (fraud_label = 1) AS fraud_txns,
       CAST((20000 * fraud_txns + total_txns) // nullif(2 * total_txns, 0) * 0.01 AS DECIMAL(10,2)) AS fraud_rate_pct,
       coalesce(sum(transaction_amount) FILTER (fraud_label = 1), 0) AS fraud_loss
FROM (SELECT *, unnest(range(5)) AS depth FROM $banded_scores)
GROUP BY 1, 2, 3, 4, 5
