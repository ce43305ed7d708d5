-- Weekday and hour from the seconds offset alone.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, TransactionDT AS TransactionDT FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, TransactionDT AS TransactionDT FROM test_transaction)
SELECT TransactionID, split,
       (((floor(TransactionDT / 86400.0 - 1)::BIGINT % 7) + 7) % 7)::INT AS weekday,
       (((floor(TransactionDT / 3600.0)::BIGINT % 24) + 24) % 24)::INT AS hour
FROM p
