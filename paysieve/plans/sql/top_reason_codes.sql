-- Each transaction's three largest weighted, scaled predictors.
WITH weights (predictor, weight) AS (
    VALUES ('previous_fraud_flag', 0.30), ('avg_amount_7d', 0.20), ('max_amount_24h', 0.16),
           ('account_age_days', 0.13), ('transaction_amount', 0.11), ('is_international', 0.10)
),
scaled AS (
    SELECT transaction_id, predictor, share
    FROM $normalized_inputs UNPIVOT (share FOR predictor IN (COLUMNS(* EXCLUDE (transaction_id, fraud_label))))
),
ranked AS (
    SELECT transaction_id,
           list(predictor ORDER BY share * weight DESC, predictor) AS names,
           list(share * weight ORDER BY share * weight DESC) AS contributions
    FROM scaled JOIN weights USING (predictor)
    GROUP BY transaction_id
)
SELECT transaction_id, array_to_string(names[1:3], ', ') AS reason_codes,
       contributions[1] AS contribution_1, contributions[2] AS contribution_2, contributions[3] AS contribution_3
FROM ranked
