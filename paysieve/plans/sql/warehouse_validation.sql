-- Table sizes and failed lookups of the raw and the clean star.
SELECT load_name,
       count(recency) AS source_rows,
       source_rows AS fact_rows,
       count(DISTINCT customer_id) AS dim_customer,
       count(DISTINCT (customer_region, is_international)) FILTER (customer_region IS NOT NULL) AS dim_geo,
       count(DISTINCT merchant_id) AS dim_merchant,
       count(DISTINCT device_id) AS dim_device,
       count(DISTINCT (channel, payment_method)) FILTER (channel || payment_method IS NOT NULL) AS dim_channel,
       count(DISTINCT transaction_datetime) AS dim_time,
       source_rows - count(customer_id) AS null_customer_key,
       source_rows - count(customer_region || is_international) AS null_geo_key,
       source_rows - count(merchant_id) AS null_merchant_key,
       source_rows - count(device_id) AS null_device_key,
       source_rows - count(channel || payment_method) AS null_channel_key,
       source_rows - count(transaction_datetime) AS null_time_key
FROM (VALUES ('raw'), ('clean')) loads (load_name)
LEFT JOIN $staged_records ON load_name = 'raw' OR recency = 1 AND is_sound
GROUP BY load_name
