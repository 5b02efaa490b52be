-- History features of the newest sound records, over staging alone and pooled with all deliveries.
WITH clean AS (
    SELECT *
    FROM (VALUES ('staged'), ('pooled')) scopes (scope)
    JOIN $all_records ON is_sound AND (scope = 'pooled' OR load_batch_id = 1)
    QUALIFY row_number() OVER (PARTITION BY scope, transaction_id ORDER BY transaction_datetime DESC, tie_rank) = 1
)
SELECT *,
       CAST(coalesce(epoch(transaction_datetime - lag(transaction_datetime) OVER history), 0) AS DOUBLE)
           AS time_since_last_txn,
       sum(transaction_amount) OVER (history ROWS 6 PRECEDING) AS trailing_total,
       count(*) OVER (history ROWS 6 PRECEDING) AS trailing_rows,
       avg(transaction_amount) OVER (history ROWS 6 PRECEDING) AS avg_amount_7d,
       CAST(max(transaction_amount) OVER (history ROWS 4 PRECEDING) AS DOUBLE) AS max_amount_24h,
       CAST(customer_id IS NULL OR row_number() OVER device_history = 1 AS INTEGER) AS new_device_flag,
       CASE WHEN customer_region = lag(customer_region) OVER history THEN 0 ELSE 1 END AS geo_switch_flag
FROM clean
WINDOW history AS (
           PARTITION BY scope, customer_id, CASE WHEN customer_id IS NULL THEN transaction_id END
           ORDER BY transaction_datetime, transaction_id NULLS FIRST),
       device_history AS (
           PARTITION BY scope, customer_id, device_id ORDER BY transaction_datetime, transaction_id NULLS FIRST)
