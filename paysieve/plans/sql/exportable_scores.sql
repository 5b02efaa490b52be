-- Logged scores that fit 255 characters, as text. The probability has many spellings, so it stays a number.
SELECT transaction_id, customer_id,
       replace(strftime(transaction_datetime, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS transaction_datetime,
       CAST(transaction_amount AS VARCHAR) AS transaction_amount,
       merchant_category, channel, customer_region,
       CAST(is_international AS VARCHAR) AS is_international,
       CAST(previous_fraud_flag AS VARCHAR) AS previous_fraud_flag,
       CAST(fraud_label AS VARCHAR) AS fraud_label,
       model_version, if(isnan(fraud_probability), NULL, fraud_probability) AS fraud_probability, risk_band
FROM $banded_scores
WHERE greatest(length(transaction_id), length(customer_id), length(merchant_category), length(channel),
               length(customer_region), length(model_version)) <= 255
