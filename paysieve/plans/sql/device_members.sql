-- The device dimension without its surrogate key.
SELECT device_id, device_type, ip_address
FROM $curated_clean
WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY transaction_datetime DESC, transaction_id DESC) = 1
