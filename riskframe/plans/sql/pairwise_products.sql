-- Products of each pair of C1, C2, C13 and D1.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(C2) THEN NULL ELSE C2 END) AS C2, (CASE WHEN isnan(C13) THEN NULL ELSE C13 END) AS C13, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1 FROM train_transaction
  UNION ALL SELECT DISTINCT 'test', TransactionID, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(C2) THEN NULL ELSE C2 END) AS C2, (CASE WHEN isnan(C13) THEN NULL ELSE C13 END) AS C13, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1 FROM test_transaction)
SELECT TransactionID, split, C1, C2, C13, D1, C1 * C2 AS "C1 C2", C1 * C13 AS "C1 C13", C1 * D1 AS "C1 D1", C2 * C13 AS "C2 C13", C2 * D1 AS "C2 D1", C13 * D1 AS "C13 D1" FROM p
