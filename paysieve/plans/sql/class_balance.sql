-- Raw records per label. An exact half that would go up to an odd last digit goes down instead.
SELECT fraud_label, txn_count,
       CAST(((20000 * txn_count + total) // (2 * total) - CAST(20000 * txn_count % (4 * total) = total AS INTEGER))
            * 0.01 AS DECIMAL(10,2)) AS share_pct
FROM (
    SELECT fraud_label, count(*) AS txn_count, (SELECT count(*) FROM stg_transactions) AS total
    FROM stg_transactions
    GROUP BY fraud_label
)
