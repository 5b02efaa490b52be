-- Days whose figures differ from those after the batch before.
WITH days AS (
    SELECT state_batch_id AS load_batch_id, CAST(transaction_datetime AS DATE) AS transaction_date,
           count(*) AS txns, count(*) FILTER (fraud_label = 1) AS fraud,
           sum(transaction_amount) FILTER (fraud_label = 1) AS loss
    FROM $batch_states
    GROUP BY ALL
),
complete AS (
    SELECT load_batch_id, transaction_date,
           coalesce(txns, 0) AS total_txns, coalesce(fraud, 0) AS fraud_txns, coalesce(loss, 0) AS fraud_loss
    FROM (SELECT DISTINCT load_batch_id FROM $all_records)
    JOIN (SELECT transaction_date, min(load_batch_id) AS since FROM days GROUP BY ALL) ON load_batch_id >= since
    LEFT JOIN days USING (load_batch_id, transaction_date)
)
SELECT *
FROM complete
QUALIFY [total_txns, fraud_txns, fraud_loss] IS DISTINCT FROM
    lag([total_txns, fraud_txns, fraud_loss]) OVER (PARTITION BY transaction_date ORDER BY load_batch_id)
