-- The split's share of rows with V1, V2, V3 equal to one.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS V1, (CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS V2, (CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS V3 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, (CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS V1, (CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS V2, (CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS V3 FROM test_transaction),
s AS (SELECT split, count(*) FILTER (WHERE V1 = 1) / count(*) AS a, count(*) FILTER (WHERE V2 = 1) / count(*) AS b,
             count(*) FILTER (WHERE V3 = 1) / count(*) AS c FROM p GROUP BY split)
SELECT TransactionID, p.split, a AS V1_sum, b AS V2_sum, c AS V3_sum FROM p JOIN s ON p.split = s.split
