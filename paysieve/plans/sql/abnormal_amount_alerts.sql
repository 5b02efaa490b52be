-- Amounts above three times the trailing mean.
SELECT transaction_id, customer_id, transaction_datetime, transaction_amount, avg_amount_7d,
       transaction_amount / avg_amount_7d AS amount_ratio, fraud_label
FROM $history_features
WHERE scope = 'staged' AND transaction_amount * trailing_rows > 3 * trailing_total
