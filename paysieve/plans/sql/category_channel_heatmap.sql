-- The fraud rate per category and channel.
WITH cells AS (
    SELECT merchant_category, if(channel IN ('web', 'app', 'pos', 'atm', 'phone'), channel, 'other') AS cell,
           count(*) AS txns, count(*) FILTER (fraud_label = 1) AS fraud,
           CAST((20000 * fraud + txns) // nullif(2 * txns, 0) * 0.01 AS DECIMAL(10,2)) AS rate
    FROM score_log
    GROUP BY merchant_category, cell
)
SELECT merchant_category, CAST(sum(txns) AS BIGINT) AS total_txns,
       max(rate) FILTER (cell = 'web') AS rate_web,
       max(rate) FILTER (cell = 'app') AS rate_app,
       max(rate) FILTER (cell = 'pos') AS rate_pos,
       max(rate) FILTER (cell = 'atm') AS rate_atm,
       max(rate) FILTER (cell = 'phone') AS rate_phone,
       max(rate) FILTER (cell = 'other') AS rate_other
FROM cells
GROUP BY merchant_category
