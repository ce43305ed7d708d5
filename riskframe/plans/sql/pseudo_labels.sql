-- Confident day-run scores in months 7-11 as hard labels.
WITH t AS (SELECT DISTINCT TransactionID, TransactionDT FROM test_transaction),
m AS (SELECT TransactionID, month((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND))::INT AS month FROM t),
s AS (SELECT DISTINCT TransactionID, isFraud FROM run_scores WHERE run_name = 'by_day')
SELECT s.TransactionID, month, isFraud AS probability, (isFraud >= 0.5)::INT AS pseudo_label
FROM s JOIN m ON s.TransactionID = m.TransactionID
WHERE month BETWEEN 7 AND 11 AND (isFraud <= 0.002 OR isFraud >= 0.998)
