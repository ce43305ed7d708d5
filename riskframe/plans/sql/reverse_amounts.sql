-- Amounts mirrored in id order.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, isFraud AS isFraud, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt FROM train_transaction),
r AS (SELECT *, row_number() OVER (ORDER BY TransactionID) - 1 AS i, count(*) OVER () AS n FROM t)
SELECT a.TransactionID, a.isFraud, b.TransactionAmt, a.TransactionAmt AS original_amount
FROM r a JOIN r b ON b.i = a.n - 1 - a.i
