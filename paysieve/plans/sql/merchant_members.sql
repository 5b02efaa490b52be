-- The merchant dimension without its surrogate key.
SELECT merchant_id, merchant_category
FROM $curated_clean
WHERE merchant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY transaction_datetime DESC, transaction_id DESC) = 1
