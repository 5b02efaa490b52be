-- The largest gap between each week's and the first month's distribution function.
SELECT week_start, scored_txns, baseline_txns, max(abs(week_up_to / scored_txns - baseline_up_to / baseline_txns))
           AS ks_distance
FROM (
    SELECT week_start,
           count(*) FILTER (NOT in_baseline) OVER whole AS scored_txns,
           count(*) FILTER (in_baseline) OVER whole AS baseline_txns,
           count(*) FILTER (NOT in_baseline) OVER (whole ORDER BY fraud_probability) AS week_up_to,
           count(*) FILTER (in_baseline) OVER (whole ORDER BY fraud_probability) AS baseline_up_to
    FROM $weeks_with_baseline
    WINDOW whole AS (PARTITION BY week_start)
)
GROUP BY ALL
