-- Each model's threshold with the highest F1.
SELECT model_version, threshold AS best_threshold, f1 AS best_f1, coalesce(alert_threshold, 0.59) AS current_threshold
FROM $threshold_impact LEFT JOIN model_settings USING (model_version)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold) = 1
