-- Customers with more than one device or region.
SELECT customer_id, count(DISTINCT device_id) AS device_count, count(DISTINCT customer_region) AS region_count
FROM $analytics_view
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING greatest(device_count, region_count) > 1
