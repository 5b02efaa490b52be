-- Labelled transactions split at the first time by which 70% have happened.
WITH labelled AS (
    SELECT *, 10 * count(*) OVER (ORDER BY transaction_datetime) >= 7 * count(*) OVER () AS enough
    FROM $clean_export
    WHERE fraud_label IN (0, 1)
),
sides AS (
    SELECT *, transaction_datetime <= min(transaction_datetime) FILTER (enough) OVER () AS trains FROM labelled
)
SELECT transaction_id, transaction_datetime, fraud_label,
       CASE WHEN trains THEN 'train' ELSE 'test' END AS split,
       avg(fraud_label) FILTER (trains AND merchant_category IS NOT NULL) OVER (PARTITION BY merchant_category)
           AS merchant_fraud_rate,
       CASE WHEN trains
            THEN count(*) OVER (PARTITION BY trains) / (2 * count(*) OVER (PARTITION BY trains, fraud_label)) END
           AS class_weight
FROM sides
