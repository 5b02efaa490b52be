-- For each week after the first month, its own scores and all of that month's.
WITH scores AS (
    SELECT week_start, fraud_probability,
           last_day(transaction_date) = min(last_day(transaction_date)) OVER () AS in_baseline
    FROM $banded_scores
    WHERE is_scored
)
SELECT weeks.week_start, fraud_probability, in_baseline
FROM (SELECT DISTINCT week_start FROM scores WHERE NOT in_baseline) weeks
JOIN scores ON in_baseline OR scores.week_start = weeks.week_start
