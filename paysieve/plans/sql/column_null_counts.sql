-- Nulls per raw column.
SELECT column_name, null_count, CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS position
FROM (SELECT count(*) - count(COLUMNS(*)) FROM stg_transactions)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
