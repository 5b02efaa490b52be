-- The 20 most repeated transaction ids.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, transaction_id NULLS FIRST) AS INTEGER) AS position,
       transaction_id, count(*) AS cnt
FROM stg_transactions
GROUP BY transaction_id
QUALIFY position <= 20 AND cnt > 1
