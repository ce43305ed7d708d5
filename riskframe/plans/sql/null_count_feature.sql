-- The split's missing-value counts of dist1, D2, M4.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END) AS dist1, (CASE WHEN isnan(D2) THEN NULL ELSE D2 END) AS D2, M4 AS M4 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, (CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END) AS dist1, (CASE WHEN isnan(D2) THEN NULL ELSE D2 END) AS D2, M4 AS M4 FROM test_transaction),
s AS (SELECT split, count(*) FILTER (WHERE dist1 IS NULL) AS a, count(*) FILTER (WHERE D2 IS NULL) AS b,
             count(*) FILTER (WHERE M4 IS NULL) AS c FROM p GROUP BY split)
SELECT TransactionID, p.split, a AS dist1_null_sum, b AS D2_null_sum, c AS M4_null_sum FROM p JOIN s ON p.split = s.split
