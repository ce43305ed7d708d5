-- Missing values as -999 (text '-999').
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(card2) THEN NULL ELSE card2 END) AS card2, card4 AS card4, (CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END) AS dist1, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1, (CASE WHEN isnan(D3) THEN NULL ELSE D3 END) AS D3, M4 AS M4, (CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS V20, P_emaildomain AS P_emaildomain FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, (CASE WHEN isnan(card2) THEN NULL ELSE card2 END) AS card2, card4 AS card4, (CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END) AS dist1, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1, (CASE WHEN isnan(D3) THEN NULL ELSE D3 END) AS D3, M4 AS M4, (CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS V20, P_emaildomain AS P_emaildomain FROM test_transaction)
SELECT TransactionID, split, coalesce(card2, -999) AS card2, coalesce(card4, '-999') AS card4,
       coalesce(dist1, -999) AS dist1, coalesce(D1, -999) AS D1, coalesce(D3, -999) AS D3,
       coalesce(M4, '-999') AS M4, coalesce(V20, -999) AS V20, coalesce(P_emaildomain, '-999') AS P_emaildomain
FROM p
