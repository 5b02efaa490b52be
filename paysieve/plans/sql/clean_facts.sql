-- The fact of the clean reload, by business keys only.
SELECT transaction_id, customer_id,
       CASE WHEN t.is_international IS NOT NULL THEN t.customer_region END AS customer_region,
       CASE WHEN t.customer_region IS NOT NULL THEN t.is_international END AS is_international,
       merchant_id, device_id,
       CASE WHEN t.payment_method IS NOT NULL THEN t.channel END AS channel,
       CASE WHEN t.channel IS NOT NULL THEN t.payment_method END AS payment_method,
       transaction_datetime, transaction_amount, fraud_label,
       upper(sha1(concat(transaction_id, customer_id, merchant_id, transaction_amount, transaction_datetime)))
           AS record_hash
FROM $curated_clean t
