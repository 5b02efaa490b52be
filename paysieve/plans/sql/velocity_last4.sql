-- Each transaction's count over its customer's last four.
SELECT transaction_id, customer_id, transaction_datetime, CAST(least(place, 4) AS INTEGER) AS txn_count_last4,
       transaction_amount, fraud_label
FROM $customer_sequence
