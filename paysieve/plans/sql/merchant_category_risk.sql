-- Fraud measures per merchant category of the wide view, ranked by loss.
WITH categories AS (
    SELECT merchant_category,
           count(*) AS total_txns,
           count(*) FILTER (fraud_label = 1) AS fraud_txns,
           CAST((20000 * fraud_txns + total_txns) // nullif(2 * total_txns, 0) * 0.01 AS DECIMAL(10,2))
               AS fraud_rate_pct,
           coalesce(sum(transaction_amount) FILTER (fraud_label = 1), 0) AS fraud_loss
    FROM $analytics_view
    GROUP BY merchant_category
)
SELECT *, row_number() OVER (ORDER BY fraud_loss DESC, merchant_category NULLS FIRST) AS position FROM categories
