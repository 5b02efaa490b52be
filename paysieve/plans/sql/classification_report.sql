-- Per-class measures, their means and the accuracy per model.
WITH counts AS (
    SELECT model_version, 'genuine' AS entry, tn AS correct, tn + fn AS predicted, tn + fp AS support
    FROM $confusion_matrix
    UNION ALL
    SELECT model_version, 'fraud', tp, tp + fp, tp + fn FROM $confusion_matrix
),
classes AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS p, coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM counts
)
SELECT model_version, entry, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT model_version, 'macro_avg', avg(p), avg(r), avg(f1), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted_avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'accuracy', NULL, NULL, sum(correct) / sum(support), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY model_version
