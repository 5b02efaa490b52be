-- Each customer's features over their distinct events.
WITH distinct_events AS (
    SELECT DISTINCT customer_id, transaction_datetime, transaction_id, transaction_amount, device_id, customer_region
    FROM $staged_records
    WHERE is_sound AND customer_id IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY customer_id
               ORDER BY transaction_datetime DESC, transaction_id DESC, transaction_amount DESC, device_id DESC,
                        customer_region DESC) AS place
    FROM distinct_events
)
SELECT customer_id,
       max(transaction_datetime) AS last_seen,
       max(device_id) FILTER (place = 1) AS last_device_id,
       max(customer_region) FILTER (place = 1) AS last_region,
       avg(transaction_amount) FILTER (place <= 7) AS avg_amount_last7,
       max(transaction_amount) FILTER (place <= 5) AS max_amount_last5,
       count(DISTINCT device_id) AS device_count
FROM numbered
GROUP BY customer_id
