-- Mean probability and class vote per id.
WITH s AS (SELECT DISTINCT * FROM run_scores)
SELECT TransactionID, count(*)::INT AS n_runs, avg(isFraud) AS probability, avg((isFraud >= 0.5)::INT::DOUBLE) AS vote
FROM s GROUP BY TransactionID
