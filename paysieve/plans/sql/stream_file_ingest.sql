-- Each file's lines by status, and the faults of its accepted records.
SELECT file_name,
       count(*) AS total_lines,
       count(*) FILTER (status = 'accepted') AS accepted_lines,
       count(*) FILTER (status = 'rejected') AS rejected_lines,
       count(*) FILTER (status = 'skipped') AS skipped_lines,
       accepted_lines - count(*) FILTER (
           status = 'accepted'
           AND regexp_full_match(transaction_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           AND TRY_CAST(transaction_timestamp AS TIMESTAMP) >= '0001-01-01') AS invalid_timestamp_rows,
       accepted_lines - count(*) FILTER (status = 'accepted' AND transaction_amount > 0) AS invalid_amount_rows
FROM $parsed_lines
GROUP BY file_name
