-- Fraud measures and impossible values over all raw records.
SELECT count(*) AS total_txns,
       count(*) FILTER (fraud_label = 1) AS fraud_txns,
       count(*) FILTER (fraud_label = 0) AS genuine_txns,
       CAST((20000 * fraud_txns + total_txns) // nullif(2 * total_txns, 0) * 0.01 AS DECIMAL(10,2)) AS fraud_rate_pct,
       coalesce(sum(transaction_amount) FILTER (fraud_label = 1), 0) AS fraud_loss_exposure,
       count(*) FILTER (transaction_amount <= 0) AS non_positive_amount,
       count(*) FILTER (customer_age NOT BETWEEN 18 AND 100) AS invalid_age,
       count(*) FILTER (account_age_days < 0) AS invalid_account_age
FROM stg_transactions
