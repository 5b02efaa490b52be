-- Layouts of timestamp text and whether they convert.
SELECT regexp_replace(transaction_timestamp, '[0-9]', '9', 'g') AS shape,
       transaction_datetime IS NOT NULL AS is_valid,
       count(*) AS row_count,
       min(transaction_timestamp) AS example,
       min(transaction_datetime) AS earliest,
       max(transaction_datetime) AS latest
FROM $staged_records
GROUP BY ALL
