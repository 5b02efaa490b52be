-- Each week's population stability index over ten bins.
WITH bins AS (
    SELECT week_start, count(*) FILTER (NOT in_baseline) AS scored_txns,
           greatest(avg(CAST(inside AS INTEGER)) FILTER (NOT in_baseline), 0.0001) AS actual,
           greatest(avg(CAST(inside AS INTEGER)) FILTER (in_baseline), 0.0001) AS expected
    FROM (
        SELECT *, (bin = 1 OR fraud_probability > (bin - 1) / 10) AND fraud_probability <= bin / 10 AS inside
        FROM (SELECT *, unnest(range(1, 11)) AS bin FROM $weeks_with_baseline)
    )
    GROUP BY week_start, bin
)
SELECT week_start, scored_txns, sum((actual - expected) * ln(actual / expected)) AS psi FROM bins GROUP BY ALL
