-- The mean precision at each fraud row's score, per model and week.
SELECT model_version, week_start, count(*) AS labelled_txns, count(*) FILTER (fraud_label = 1) AS fraud_txns,
       avg(precision_here) FILTER (fraud_label = 1) AS average_precision
FROM (
    SELECT *, avg(fraud_label) OVER (PARTITION BY model_version, week_start ORDER BY fraud_probability DESC)
                  AS precision_here
    FROM $resolved_scores
)
GROUP BY model_version, week_start
