-- The mean score per day, week and month.
SELECT grain, period_start, count(*) AS scored_txns, avg(fraud_probability) AS mean_probability
FROM (
    SELECT fraud_probability, unnest(['day', 'week', 'month']) AS grain,
           unnest([transaction_date, week_start, CAST(date_trunc('month', transaction_date) AS DATE)]) AS period_start
    FROM $banded_scores
    WHERE is_scored
)
GROUP BY grain, period_start
