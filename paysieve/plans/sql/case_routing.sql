-- Each scored transaction's band and route.
SELECT transaction_id, risk_band,
       CASE risk_band WHEN 'High' THEN 'manual_review' WHEN 'Medium' THEN 'rule_check' WHEN 'Low' THEN 'monitor'
            ELSE 'unscored' END AS route,
       CASE WHEN risk_band = 'Medium'
            THEN if(transaction_amount > 10000, 1, 0) + if(is_international = 1, 1, 0)
                 + if(previous_fraud_flag = 1, 1, 0) END AS rule_score
FROM $banded_scores
