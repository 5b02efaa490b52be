-- The geography dimension without its surrogate key.
SELECT customer_region, is_international FROM $curated_clean WHERE customer_region IS NOT NULL GROUP BY ALL
