-- Fraud measures and share of loss per region, category and channel.
SELECT dimension, segment,
       count(*) AS total_txns,
       count(*) FILTER (fraud_label = 1) AS fraud_txns,
       CAST((20000 * fraud_txns + total_txns) // nullif(2 * total_txns, 0) * 0.01 AS DECIMAL(10,2)) AS fraud_rate_pct,
       coalesce(sum(transaction_amount) FILTER (fraud_label = 1), 0) AS fraud_loss,
       fraud_loss / (SELECT nullif(sum(transaction_amount), 0) FROM score_log WHERE fraud_label = 1) AS loss_share
FROM score_log UNPIVOT INCLUDE NULLS (segment FOR dimension IN (customer_region, merchant_category, channel))
GROUP BY dimension, segment
