-- Customers grouped by everyone they can reach through shared devices.
WITH RECURSIVE clean AS (SELECT * FROM $curated_clean WHERE customer_id IS NOT NULL),
anchors AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY device_id) AS other
    FROM clean
    WHERE device_id IS NOT NULL
),
links AS (SELECT customer_id, other FROM anchors UNION SELECT other, customer_id FROM anchors),
reachable AS (
    SELECT customer_id, customer_id AS origin FROM links WHERE customer_id <> other
    UNION
    SELECT other, origin FROM reachable JOIN links USING (customer_id) WHERE origin < other
),
members AS (SELECT customer_id, min(origin) AS group_id FROM reachable GROUP BY customer_id),
totals AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_size, count(*) AS group_txns,
           count(*) FILTER (fraud_label = 1) AS group_fraud_txns
    FROM members JOIN clean USING (customer_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN totals USING (group_id)
