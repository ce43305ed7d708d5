-- Pooled frequency of card1, addr1, P_emaildomain.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, card1 AS card1, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1, P_emaildomain AS P_emaildomain FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, card1 AS card1, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1, P_emaildomain AS P_emaildomain FROM test_transaction),
a AS (SELECT card1, count(*) AS n FROM p WHERE card1 IS NOT NULL GROUP BY 1),
b AS (SELECT addr1, count(*) AS n FROM p WHERE addr1 IS NOT NULL GROUP BY 1),
c AS (SELECT P_emaildomain, count(*) AS n FROM p WHERE P_emaildomain IS NOT NULL GROUP BY 1)
SELECT p.TransactionID, p.split, a.n AS card1_fq_enc, b.n AS addr1_fq_enc, c.n AS P_emaildomain_fq_enc
FROM p LEFT JOIN a ON p.card1 = a.card1 LEFT JOIN b ON p.addr1 = b.addr1 LEFT JOIN c ON p.P_emaildomain = c.P_emaildomain
