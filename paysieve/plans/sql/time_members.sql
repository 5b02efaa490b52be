-- The time dimension without its surrogate key.
SELECT instant AS transaction_datetime,
       CAST(instant AS DATE) AS transaction_date,
       CAST(hour(instant) AS INTEGER) AS transaction_hour,
       CAST(month(instant) AS INTEGER) AS transaction_month,
       CAST(year(instant) AS INTEGER) AS transaction_year
FROM (SELECT DISTINCT transaction_datetime AS instant FROM $curated_clean)
