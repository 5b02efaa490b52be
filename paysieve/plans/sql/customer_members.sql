-- The customer dimension without its surrogate key.
SELECT customer_id, customer_age, account_age_days, previous_fraud_flag
FROM $curated_clean
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_datetime DESC, transaction_id DESC) = 1
