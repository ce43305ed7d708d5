-- Text-order codes of card4, P_emaildomain, M4 (NULL written 'nan').
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, card4 AS card4, P_emaildomain AS P_emaildomain, M4 AS M4 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, card4 AS card4, P_emaildomain AS P_emaildomain, M4 AS M4 FROM test_transaction),
a AS (SELECT t, (dense_rank() OVER (ORDER BY t) - 1)::INT AS code FROM (SELECT DISTINCT coalesce(card4::VARCHAR, 'nan') AS t FROM p)), b AS (SELECT t, (dense_rank() OVER (ORDER BY t) - 1)::INT AS code FROM (SELECT DISTINCT coalesce(P_emaildomain::VARCHAR, 'nan') AS t FROM p)), c AS (SELECT t, (dense_rank() OVER (ORDER BY t) - 1)::INT AS code FROM (SELECT DISTINCT coalesce(M4::VARCHAR, 'nan') AS t FROM p))
SELECT p.TransactionID, p.split, a.code AS card4, b.code AS P_emaildomain, c.code AS M4
FROM p JOIN a ON coalesce(p.card4, 'nan') = a.t JOIN b ON coalesce(p.P_emaildomain, 'nan') = b.t JOIN c ON coalesce(p.M4, 'nan') = c.t
