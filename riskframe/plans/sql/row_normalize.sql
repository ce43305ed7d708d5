-- C1, C2, C13 over 1000 plus the row's L2 norm.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(C2) THEN NULL ELSE C2 END) AS C2, (CASE WHEN isnan(C13) THEN NULL ELSE C13 END) AS C13 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(C2) THEN NULL ELSE C2 END) AS C2, (CASE WHEN isnan(C13) THEN NULL ELSE C13 END) AS C13 FROM test_transaction),
n AS (SELECT *, sqrt(C1 * C1 + C2 * C2 + C13 * C13) AS norm FROM p)
SELECT TransactionID, split, C1 / (1000 + norm) AS C1, C2 / (1000 + norm) AS C2, C13 / (1000 + norm) AS C13 FROM n
