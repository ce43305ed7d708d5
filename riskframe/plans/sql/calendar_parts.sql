-- Timestamp and calendar parts of every distinct transaction.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, TransactionDT AS TransactionDT FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, TransactionDT AS TransactionDT FROM test_transaction)
SELECT TransactionID, split, (TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND) AS ts, year((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND))::INT AS year, month((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND))::INT AS month,
       (isodow((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND)) - 1)::INT AS dow, hour((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND))::INT AS hour, day((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND))::INT AS day
FROM p
