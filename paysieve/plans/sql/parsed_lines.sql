-- Every delivered line with its fields and whether it is accepted, rejected or skipped.
WITH split AS (
    SELECT file_name, line_text,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN written] AS fields
    FROM landing_lines
)
SELECT file_name,
       CASE WHEN line_text IN ('', (SELECT string_agg(column_name, ',') FROM (DESCRIBE stg_transactions)))
            THEN 'skipped'
            WHEN len(fields) = 18 AND array_to_string(written, ',') = line_text
                 AND (fields[4] IS NULL OR regexp_full_match(fields[4], '-?\d+(\.\d\d?)?')
                                           AND TRY_CAST(fields[4] AS DECIMAL(18,2)) IS NOT NULL)
                 AND list_bool_and([field IS NULL OR regexp_full_match(field, '-?\d+')
                                                     AND TRY_CAST(field AS INTEGER) IS NOT NULL
                                    FOR field IN list_select(fields, [13, 15, 16, 17, 18])])
            THEN 'accepted'
            ELSE 'rejected' END AS status,
       fields[1] AS transaction_id,
       fields[2] AS customer_id,
       fields[3] AS transaction_timestamp,
       TRY_CAST(fields[4] AS DECIMAL(18,2)) AS transaction_amount,
       fields[5] AS currency,
       fields[6] AS merchant_id,
       fields[7] AS merchant_category,
       fields[8] AS payment_method,
       fields[9] AS channel,
       fields[10] AS device_type,
       fields[11] AS device_id,
       fields[12] AS ip_address,
       TRY_CAST(fields[13] AS INTEGER) AS customer_age,
       fields[14] AS customer_region,
       TRY_CAST(fields[15] AS INTEGER) AS account_age_days,
       TRY_CAST(fields[16] AS INTEGER) AS is_international,
       TRY_CAST(fields[17] AS INTEGER) AS previous_fraud_flag,
       TRY_CAST(fields[18] AS INTEGER) AS fraud_label
FROM split
