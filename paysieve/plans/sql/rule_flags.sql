-- Each transaction's rule flags and score.
SELECT * EXCLUDE (fraud_label) FROM $flagged_transactions
