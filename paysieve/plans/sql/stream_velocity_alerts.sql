-- Sliding hours with two or more of a customer's transactions.
SELECT customer_id, window_start, window_start + INTERVAL 60 MINUTES AS window_end,
       count(DISTINCT transaction_id) AS txn_count, max(transaction_amount) AS max_amount
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, transaction_datetime) - to_minutes(unnest(range(0, 60, 10)))
                  AS window_start
    FROM $staged_records
    WHERE is_sound AND customer_id IS NOT NULL AND transaction_id IS NOT NULL
)
GROUP BY customer_id, window_start
HAVING txn_count >= 2
