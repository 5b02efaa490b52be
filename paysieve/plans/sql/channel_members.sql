-- The channel dimension without its surrogate key.
SELECT channel, payment_method FROM $curated_clean WHERE channel IS NOT NULL AND payment_method IS NOT NULL GROUP BY ALL
