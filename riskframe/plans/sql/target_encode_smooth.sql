-- Smoothed train fraud rate (s = 10) of card1 and P_emaildomain.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, isFraud, card1 AS card1, P_emaildomain AS P_emaildomain FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, NULL::BIGINT AS isFraud, card1 AS card1, P_emaildomain AS P_emaildomain FROM test_transaction),
pr AS (SELECT avg(isFraud) AS prior FROM p WHERE split = 'train'),
a AS (SELECT card1, count(*) AS n, sum(isFraud) AS s FROM p WHERE split = 'train' AND card1 IS NOT NULL GROUP BY 1),
b AS (SELECT P_emaildomain, count(*) AS n, sum(isFraud) AS s FROM p WHERE split = 'train' AND P_emaildomain IS NOT NULL GROUP BY 1)
SELECT p.TransactionID, p.split,
  CASE WHEN p.card1 IS NULL THEN NULL WHEN a.n IS NULL THEN prior ELSE (a.s + 10 * prior) / (a.n + 10) END AS card1,
  CASE WHEN p.P_emaildomain IS NULL THEN NULL WHEN b.n IS NULL THEN prior ELSE (b.s + 10 * prior) / (b.n + 10) END AS P_emaildomain
FROM p CROSS JOIN pr LEFT JOIN a ON p.card1 = a.card1 LEFT JOIN b ON p.P_emaildomain = b.P_emaildomain
