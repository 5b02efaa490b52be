-- Per fraud row, the share of genuine rows it outranks and the precision at its score, averaged.
WITH ranked AS (
    SELECT model_version, fraud_label,
           avg(fraud_label) OVER (PARTITION BY model_version ORDER BY fraud_probability DESC) AS precision_here,
           (sum(1 - fraud_label) OVER (PARTITION BY model_version ORDER BY fraud_probability)
               - sum(1 - fraud_label) OVER (PARTITION BY model_version, fraud_probability) / 2)
               / nullif(sum(1 - fraud_label) OVER (PARTITION BY model_version), 0) AS outranked
    FROM $resolved_scores
)
SELECT model_version, count(*) AS labelled_txns, count(*) FILTER (fraud_label = 1) AS fraud_txns,
       avg(outranked) FILTER (fraud_label = 1) AS roc_auc,
       avg(precision_here) FILTER (fraud_label = 1) AS average_precision
FROM ranked
GROUP BY model_version
