-- Changes of device or region within an hour.
SELECT transaction_id, customer_id,
       lag(transaction_id) OVER history AS previous_transaction_id,
       date_diff('second', lag(transaction_datetime) OVER history, transaction_datetime) AS gap_seconds,
       CASE WHEN device_id <> lag(device_id) OVER history THEN 1 ELSE 0 END AS device_changed,
       CASE WHEN customer_region <> lag(customer_region) OVER history THEN 1 ELSE 0 END AS region_changed,
       fraud_label
FROM $clean_export
WHERE customer_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_datetime, transaction_id NULLS FIRST)
QUALIFY gap_seconds <= 3600 AND 1 IN (device_changed, region_changed)
