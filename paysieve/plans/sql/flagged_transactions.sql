-- The wide view with rule flags and score.
SELECT transaction_id, customer_id, transaction_amount, fraud_label,
       CASE WHEN transaction_amount > 10000 THEN 1 ELSE 0 END AS rule_high_amount,
       CASE WHEN is_international = 1 THEN 1 ELSE 0 END AS rule_international,
       CASE WHEN previous_fraud_flag = 1 THEN 1 ELSE 0 END AS rule_prior_fraud,
       rule_high_amount + rule_international + rule_prior_fraud AS total_rule_score
FROM $analytics_view
