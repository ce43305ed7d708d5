-- 1 when the column has a value, else 0.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END) AS dist1, (CASE WHEN isnan(D2) THEN NULL ELSE D2 END) AS D2, M4 AS M4, R_emaildomain AS R_emaildomain FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, (CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END) AS dist1, (CASE WHEN isnan(D2) THEN NULL ELSE D2 END) AS D2, M4 AS M4, R_emaildomain AS R_emaildomain FROM test_transaction)
SELECT TransactionID, split,
       (dist1 IS NOT NULL)::INT AS dist1_nan_indicator, (D2 IS NOT NULL)::INT AS D2_nan_indicator,
       (M4 IS NOT NULL)::INT AS M4_nan_indicator, (R_emaildomain IS NOT NULL)::INT AS R_emaildomain_nan_indicator
FROM p
