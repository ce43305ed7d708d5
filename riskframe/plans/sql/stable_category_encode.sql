-- Codes + 1 for common train values with a train share in (0.1, 0.4), else 0.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, card1 AS card1, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1, P_emaildomain AS P_emaildomain, card4 AS card4 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, card1 AS card1, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1, P_emaildomain AS P_emaildomain, card4 AS card4 FROM test_transaction),
ac AS (SELECT t, (dense_rank() OVER (ORDER BY t) - 1)::INT AS code FROM (SELECT DISTINCT coalesce(card1::VARCHAR, 'nan') AS t FROM p)),
an AS (SELECT card1 AS v, count(*) FILTER (WHERE split = 'train') AS tn, count(*) FILTER (WHERE split = 'test') AS sn FROM p GROUP BY 1),
a AS (SELECT v, CASE WHEN tn > 100 AND tn / (tn + sn) > 0.1 AND tn / (tn + sn) < 0.4 THEN code + 1 ELSE 0 END AS enc FROM an JOIN ac ON coalesce(v::VARCHAR, 'nan') = t),
bc AS (SELECT t, (dense_rank() OVER (ORDER BY t) - 1)::INT AS code FROM (SELECT DISTINCT coalesce(addr1::VARCHAR, 'nan') AS t FROM p)),
bn AS (SELECT addr1 AS v, count(*) FILTER (WHERE split = 'train') AS tn, count(*) FILTER (WHERE split = 'test') AS sn FROM p GROUP BY 1),
b AS (SELECT v, CASE WHEN tn > 100 AND tn / (tn + sn) > 0.1 AND tn / (tn + sn) < 0.4 THEN code + 1 ELSE 0 END AS enc FROM bn JOIN bc ON coalesce(v::VARCHAR, 'nan') = t),
cc AS (SELECT t, (dense_rank() OVER (ORDER BY t) - 1)::INT AS code FROM (SELECT DISTINCT coalesce(P_emaildomain::VARCHAR, 'nan') AS t FROM p)),
cn AS (SELECT P_emaildomain AS v, count(*) FILTER (WHERE split = 'train') AS tn, count(*) FILTER (WHERE split = 'test') AS sn FROM p GROUP BY 1),
c AS (SELECT v, CASE WHEN tn > 100 AND tn / (tn + sn) > 0.1 AND tn / (tn + sn) < 0.4 THEN code + 1 ELSE 0 END AS enc FROM cn JOIN cc ON coalesce(v::VARCHAR, 'nan') = t),
dc AS (SELECT t, (dense_rank() OVER (ORDER BY t) - 1)::INT AS code FROM (SELECT DISTINCT coalesce(card4::VARCHAR, 'nan') AS t FROM p)),
dn AS (SELECT card4 AS v, count(*) FILTER (WHERE split = 'train') AS tn, count(*) FILTER (WHERE split = 'test') AS sn FROM p GROUP BY 1),
d AS (SELECT v, CASE WHEN tn > 100 AND tn / (tn + sn) > 0.1 AND tn / (tn + sn) < 0.4 THEN code + 1 ELSE 0 END AS enc FROM dn JOIN dc ON coalesce(v::VARCHAR, 'nan') = t)
SELECT p.TransactionID, p.split, a.enc::INT AS card1, b.enc::INT AS addr1, c.enc::INT AS P_emaildomain, d.enc::INT AS card4
FROM p JOIN a ON p.card1 IS NOT DISTINCT FROM a.v JOIN b ON p.addr1 IS NOT DISTINCT FROM b.v
       JOIN c ON p.P_emaildomain IS NOT DISTINCT FROM c.v JOIN d ON p.card4 IS NOT DISTINCT FROM d.v
