-- Lifetime counts by the month of each customer's first transaction.
SELECT CAST(month(first_seen) AS INTEGER) AS cohort_month,
       count(transaction_id) AS total_txns,
       count(*) FILTER (fraud_label = 1) AS fraud_txns
FROM (SELECT *, min(transaction_datetime) OVER (PARTITION BY customer_id) AS first_seen FROM $curated_clean)
WHERE customer_id IS NOT NULL
GROUP BY cohort_month
