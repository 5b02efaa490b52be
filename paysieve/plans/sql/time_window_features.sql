-- Counts and amounts over true time spans.
SELECT transaction_id, customer_id, transaction_datetime,
       count(*) OVER (history RANGE INTERVAL 600 SECONDS PRECEDING) AS txns_10min,
       count(*) OVER (history RANGE INTERVAL 3600 SECONDS PRECEDING) AS txns_60min,
       count(*) OVER (history RANGE INTERVAL 86400 SECONDS PRECEDING) AS txns_24h,
       max(transaction_amount) OVER (history RANGE INTERVAL 86400 SECONDS PRECEDING) AS max_amount_last_24h,
       avg(transaction_amount) OVER (history RANGE INTERVAL 604800 SECONDS PRECEDING) AS avg_amount_last_7d
FROM $clean_export
WINDOW history AS (
    PARTITION BY customer_id, CASE WHEN customer_id IS NULL THEN transaction_id END ORDER BY transaction_datetime)
