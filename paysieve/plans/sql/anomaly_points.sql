-- Each logged amount against its customer's trailing mean.
SELECT transaction_id, transaction_amount,
       avg(transaction_amount) OVER (
           PARTITION BY customer_id, CASE WHEN customer_id IS NULL THEN transaction_id END
           ORDER BY transaction_datetime, transaction_id ROWS 6 PRECEDING) AS avg_amount_7d,
       transaction_amount / nullif(avg_amount_7d, 0) AS amount_ratio,
       if(is_scored, fraud_probability, NULL) AS fraud_probability,
       fraud_label
FROM $banded_scores
