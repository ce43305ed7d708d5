-- Class counts and N / P.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, isFraud AS isFraud FROM train_transaction)
SELECT count(*) FILTER (WHERE isFraud = 1) AS positives, count(*) FILTER (WHERE isFraud = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE isFraud = 1) > 0 THEN count(*) FILTER (WHERE isFraud = 0) / count(*) FILTER (WHERE isFraud = 1) END AS weight
FROM t
