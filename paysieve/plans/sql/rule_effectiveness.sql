-- Alerts and fraud caught per rule among resolved cases.
WITH resolved AS (SELECT * FROM $flagged_transactions WHERE fraud_label IN (0, 1))
SELECT rule_name,
       count(fraud_label) AS alerts,
       count(*) FILTER (fraud_label = 1) AS fraud_alerts,
       coalesce(sum(transaction_amount) FILTER (fraud_label = 1), 0) AS fraud_amount_caught,
       coalesce(fraud_alerts / nullif(alerts, 0), 0) AS "precision",
       coalesce(fraud_alerts / (SELECT nullif(count(*), 0) FROM resolved WHERE fraud_label = 1), 0) AS recall
FROM unnest(['high_amount', 'international', 'prior_fraud', 'any_rule', 'two_rules', 'all_rules']) rules (rule_name)
LEFT JOIN resolved ON CASE rule_name
    WHEN 'high_amount' THEN rule_high_amount = 1
    WHEN 'international' THEN rule_international = 1
    WHEN 'prior_fraud' THEN rule_prior_fraud = 1
    WHEN 'any_rule' THEN total_rule_score >= 1
    WHEN 'two_rules' THEN total_rule_score >= 2
    WHEN 'all_rules' THEN total_rule_score >= 3 END
GROUP BY rule_name
