-- Distinct sound records that break a rule by their own values.
SELECT DISTINCT transaction_id, customer_id, transaction_datetime, transaction_amount,
       CASE WHEN transaction_amount > 10000 THEN 1 ELSE 0 END AS rule_high_amount,
       CASE WHEN is_international = 1 THEN 1 ELSE 0 END AS rule_international,
       CASE WHEN previous_fraud_flag = 1 THEN 1 ELSE 0 END AS rule_prior_fraud,
       rule_high_amount + rule_international + rule_prior_fraud AS total_rule_score
FROM $staged_records
WHERE is_sound AND total_rule_score >= 1
