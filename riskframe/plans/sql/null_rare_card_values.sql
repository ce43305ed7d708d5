-- card1 kept only when seen more than 10 times in train.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, card1 AS card1 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, card1 AS card1 FROM test_transaction),
c AS (SELECT card1, count(*) AS n FROM p WHERE split = 'train' AND card1 IS NOT NULL GROUP BY card1)
SELECT p.TransactionID, p.split, CASE WHEN c.n > 10 THEN p.card1 END AS card1
FROM p LEFT JOIN c ON p.card1 = c.card1
