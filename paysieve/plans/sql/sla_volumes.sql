-- Cases and amount per day and band.
SELECT transaction_date, risk_band, count(*) AS case_count, sum(transaction_amount) AS case_amount
FROM $banded_scores
GROUP BY transaction_date, risk_band
