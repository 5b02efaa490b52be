-- Each amount against its customer's mean, which is taken half up in whole millionths.
WITH totals AS (
    SELECT *, CAST(sum(transaction_amount) OVER customer * 1000000 AS HUGEINT) AS millionths,
           count(*) OVER customer AS txns
    FROM $curated_clean
    WHERE customer_id IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_id)
)
SELECT transaction_id, customer_id, transaction_amount,
       CAST(CAST((2 * millionths + txns) // (2 * txns) AS DECIMAL(28,0)) * 0.000001 AS DECIMAL(22,6)) AS avg_amt,
       CAST(transaction_amount - avg_amt AS DECIMAL(22,6)) AS deviation,
       fraud_label
FROM totals
