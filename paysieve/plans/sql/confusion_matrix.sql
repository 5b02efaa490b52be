-- Actual against predicted classes per model.
SELECT model_version, operating_threshold AS threshold,
       count(*) FILTER (fraud_probability < operating_threshold AND fraud_label = 0) AS tn,
       count(*) FILTER (fraud_probability >= operating_threshold AND fraud_label = 0) AS fp,
       count(*) FILTER (fraud_probability < operating_threshold AND fraud_label = 1) AS fn,
       count(*) FILTER (fraud_probability >= operating_threshold AND fraud_label = 1) AS tp
FROM $resolved_scores
GROUP BY ALL
