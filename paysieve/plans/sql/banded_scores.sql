-- Logged scores with their date, week, risk band and operating threshold.
SELECT score_log.*,
       CAST(transaction_datetime AS DATE) AS transaction_date,
       transaction_date - CAST(dayofweek(transaction_date) AS INTEGER) AS week_start,
       coalesce(fraud_probability BETWEEN 0 AND 1, false) AS is_scored,
       CASE WHEN fraud_probability > -0.01 AND fraud_probability <= 0.3 THEN 'Low'
            WHEN fraud_probability > 0.3 AND fraud_probability <= 0.7 THEN 'Medium'
            WHEN fraud_probability > 0.7 AND fraud_probability <= 1.01 THEN 'High' END AS risk_band,
       coalesce(alert_threshold, 0.59) AS operating_threshold
FROM score_log LEFT JOIN model_settings USING (model_version)
