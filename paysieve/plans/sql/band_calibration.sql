-- Predicted against observed fraud per model and band.
SELECT model_version, risk_band, count(*) AS labelled_txns, count(*) FILTER (fraud_label = 1) AS fraud_txns,
       avg(fraud_probability) AS mean_probability, fraud_txns / labelled_txns AS observed_fraud_rate
FROM $resolved_scores
GROUP BY model_version, risk_band
