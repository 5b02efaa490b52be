-- Scores per risk band.
WITH bands AS (
    SELECT risk_band, count(transaction_id) AS txn_count, CAST(sum(txn_count) OVER () AS BIGINT) AS banded
    FROM unnest(['Low', 'Medium', 'High']) names (risk_band) LEFT JOIN $banded_scores USING (risk_band)
    GROUP BY risk_band
)
SELECT risk_band, txn_count,
       CAST((20000 * txn_count + banded) // nullif(2 * banded, 0) * 0.01 AS DECIMAL(10,2)) AS share_pct
FROM bands
