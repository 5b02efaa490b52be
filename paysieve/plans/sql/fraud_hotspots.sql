-- Fraud measures per value of four raw columns, ranked within each column.
WITH segments AS (
    SELECT dimension, segment,
           count(*) AS total_txns,
           count(*) FILTER (fraud_label = 1) AS fraud_txns,
           CAST((20000 * fraud_txns + total_txns) // nullif(2 * total_txns, 0) * 0.01 AS DECIMAL(10,2))
               AS fraud_rate_pct,
           coalesce(sum(transaction_amount) FILTER (fraud_label = 1), 0) AS fraud_loss_exposure
    FROM stg_transactions
    UNPIVOT INCLUDE NULLS (segment FOR dimension IN (channel, merchant_category, customer_region, payment_method))
    GROUP BY dimension, segment
)
SELECT *, row_number() OVER (
           PARTITION BY dimension
           ORDER BY fraud_rate_pct DESC, fraud_loss_exposure DESC, segment NULLS FIRST) AS position
FROM segments
