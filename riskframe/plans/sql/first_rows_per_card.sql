-- First three train rows (by id) per card1.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, card1 AS card1, isFraud AS isFraud FROM train_transaction),
r AS (SELECT *, row_number() OVER (PARTITION BY card1 ORDER BY TransactionID)::INT AS rn FROM t WHERE card1 IS NOT NULL)
SELECT TransactionID, card1, rn, isFraud FROM r WHERE rn <= 3
