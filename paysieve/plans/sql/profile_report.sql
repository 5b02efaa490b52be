-- Shape, missing cells and the amount distribution of the raw records.
SELECT count(*) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM $column_null_counts) AS column_count,
       (SELECT CAST(sum(null_count) AS BIGINT) FROM $column_null_counts) AS missing_cells,
       100 * avg(fraud_label) AS labelled_fraud_pct,
       coalesce(sum(transaction_amount) FILTER (fraud_label = 1), 0) AS fraud_loss_exposure,
       count(amount) AS amount_count,
       avg(transaction_amount) AS amount_mean,
       stddev_samp(amount) AS amount_std,
       min(transaction_amount) AS amount_min,
       quantile_cont(amount, 0.5) AS amount_p50,
       quantile_cont(amount, 0.95) AS amount_p95,
       quantile_cont(amount, 0.99) AS amount_p99,
       max(transaction_amount) AS amount_max
FROM (SELECT *, CAST(transaction_amount AS DOUBLE) AS amount FROM stg_transactions)
