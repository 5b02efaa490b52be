-- Logged scores that have both a real probability and a label.
SELECT * FROM $banded_scores WHERE is_scored AND fraud_label IN (0, 1)
