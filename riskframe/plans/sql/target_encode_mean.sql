-- Train fraud rate of card1 and addr1, prior when missing or unseen.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, isFraud, card1 AS card1, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, NULL::BIGINT AS isFraud, card1 AS card1, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1 FROM test_transaction),
pr AS (SELECT avg(isFraud) AS prior FROM p WHERE split = 'train'),
a AS (SELECT card1, avg(isFraud) AS m FROM p WHERE split = 'train' AND card1 IS NOT NULL GROUP BY 1),
b AS (SELECT addr1, avg(isFraud) AS m FROM p WHERE split = 'train' AND addr1 IS NOT NULL GROUP BY 1)
SELECT p.TransactionID, p.split, coalesce(a.m, prior) AS mean_isFraud_card1, coalesce(b.m, prior) AS mean_isFraud_addr1
FROM p CROSS JOIN pr LEFT JOIN a ON p.card1 = a.card1 LEFT JOIN b ON p.addr1 = b.addr1
