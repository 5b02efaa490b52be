-- Every resolved score against every candidate threshold.
SELECT model_version, threshold,
       count(*) FILTER (fraud_probability >= threshold) AS alerts,
       count(*) FILTER (fraud_probability >= threshold AND fraud_label = 1) AS tp,
       alerts - tp AS fp,
       count(*) FILTER (fraud_probability < threshold AND fraud_label = 1) AS fn,
       coalesce(tp / nullif(alerts, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       coalesce(sum(transaction_amount) FILTER (fraud_probability >= threshold AND fraud_label = 1), 0)
           AS fraud_amount_caught
FROM (SELECT *, unnest(range(5, 96)) / 100 AS threshold FROM $resolved_scores)
GROUP BY model_version, threshold
