-- Each customer's sixth and later transactions.
SELECT transaction_id, customer_id, transaction_datetime, 6 AS velocity_score, fraud_label
FROM $customer_sequence
WHERE place >= 6
