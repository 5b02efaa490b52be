-- Volumes, failures, mean score and alerts per model and day.
SELECT model_version, transaction_date,
       count(*) FILTER (is_scored) AS scored_txns,
       count(*) FILTER (NOT is_scored) AS failed_txns,
       avg(fraud_probability) FILTER (is_scored) AS mean_probability,
       count(*) FILTER (is_scored AND fraud_probability > 0.7) AS high_risk_txns,
       count(*) FILTER (is_scored AND fraud_probability >= operating_threshold) AS alerts
FROM $banded_scores
GROUP BY model_version, transaction_date
