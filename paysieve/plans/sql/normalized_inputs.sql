-- The predictors scaled to 0..1 by their range.
SELECT transaction_id, fraud_label,
       (COLUMNS(* EXCLUDE (transaction_id, fraud_label))
            - min(COLUMNS(* EXCLUDE (transaction_id, fraud_label))) OVER ())
       / (max(COLUMNS(* EXCLUDE (transaction_id, fraud_label))) OVER ()
            - min(COLUMNS(* EXCLUDE (transaction_id, fraud_label))) OVER () + 1e-9)
FROM $model_inputs
