-- The 50 transactions with the highest rule score and amount.
SELECT CAST(row_number() OVER (ORDER BY total_rule_score DESC, transaction_amount DESC, transaction_id) AS INTEGER)
           AS position,
       transaction_id, customer_id, total_rule_score, transaction_amount, fraud_label
FROM $flagged_transactions
WHERE transaction_id IS NOT NULL
QUALIFY position <= 50
