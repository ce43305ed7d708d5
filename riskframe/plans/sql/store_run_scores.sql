-- The stored table after merging: one row per (run, id).
SELECT DISTINCT run_name, TransactionID, isFraud FROM run_scores
WHERE run_name IS NOT NULL AND TransactionID IS NOT NULL AND isFraud BETWEEN 0 AND 1
