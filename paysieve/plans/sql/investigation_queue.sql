-- All high-risk transactions in order of urgency.
SELECT row_number() OVER (ORDER BY fraud_probability DESC, transaction_amount DESC, transaction_id) AS position,
       transaction_id, customer_id, transaction_datetime, transaction_amount, merchant_category, channel,
       fraud_probability
FROM $banded_scores
WHERE risk_band = 'High'
