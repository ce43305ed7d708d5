-- Months up to six fit, later months validate.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, TransactionDT AS TransactionDT FROM train_transaction)
SELECT TransactionID, month((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND))::INT AS month, CASE WHEN month((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND)) <= 6 THEN 'train' ELSE 'valid' END AS role FROM t
