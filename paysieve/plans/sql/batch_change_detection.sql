-- Delivered records by whether a lower batch had their hash, their id or neither.
WITH versions AS (
    SELECT load_batch_id, transaction_id,
           upper(sha1(concat(transaction_id, customer_id, merchant_id, transaction_amount, transaction_timestamp)))
               AS record_hash,
           count(*) AS copies
    FROM $all_records
    WHERE transaction_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE (SELECT bool_or(earlier.record_hash = this.record_hash)
             FROM versions earlier
             WHERE earlier.transaction_id = this.transaction_id AND earlier.load_batch_id < this.load_batch_id)
            WHEN true THEN 'resent' WHEN false THEN 'changed' ELSE 'new' END AS status
FROM versions this
WHERE load_batch_id > 1
