-- Fraud measures per week number: 1, plus the Sundays since 1 January.
SELECT CAST(strftime(transaction_date, '%U') AS INTEGER)
           + CAST(dayofweek(date_trunc('year', transaction_date)) > 0 AS INTEGER) AS week_number,
       CAST(sum(total_txns) AS BIGINT) AS total_txns,
       CAST(sum(fraud_txns) AS BIGINT) AS fraud_txns,
       sum(fraud_loss_exposure) AS fraud_loss
FROM $daily_trend
GROUP BY week_number
