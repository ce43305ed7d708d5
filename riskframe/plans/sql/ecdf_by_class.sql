-- Per class, the share of rows with amount at most each value.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, isFraud AS isFraud, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt FROM train_transaction),
n AS (SELECT isFraud, count(*) AS n FROM t GROUP BY 1),
c AS (SELECT isFraud, TransactionAmt AS value, count(*) AS k FROM t WHERE TransactionAmt IS NOT NULL GROUP BY ALL)
SELECT c.isFraud, value, sum(k) OVER (PARTITION BY c.isFraud ORDER BY value) / n AS ecdf FROM c JOIN n ON c.isFraud = n.isFraud
