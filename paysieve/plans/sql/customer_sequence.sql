-- Clean transactions numbered within their customer's history.
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_datetime, transaction_id NULLS FIRST)
              AS place
FROM $curated_clean
