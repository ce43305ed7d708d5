-- C1, C2, C13 over their largest absolute train value.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(C2) THEN NULL ELSE C2 END) AS C2, (CASE WHEN isnan(C13) THEN NULL ELSE C13 END) AS C13 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(C2) THEN NULL ELSE C2 END) AS C2, (CASE WHEN isnan(C13) THEN NULL ELSE C13 END) AS C13 FROM test_transaction),
m AS (SELECT max(abs(C1)) AS m1, max(abs(C2)) AS m2, max(abs(C13)) AS m13 FROM p WHERE split = 'train')
SELECT TransactionID, split,
  CASE WHEN m1 IS NULL OR m1 = 0 THEN C1 ELSE C1 / m1 END AS C1,
  CASE WHEN m2 IS NULL OR m2 = 0 THEN C2 ELSE C2 / m2 END AS C2,
  CASE WHEN m13 IS NULL OR m13 = 0 THEN C13 ELSE C13 / m13 END AS C13
FROM p, m
