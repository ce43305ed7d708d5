-- card1 and addr1 minus the mean time of rows sharing the code, per split.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, card1 AS card1, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1, TransactionDT AS TransactionDT FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, card1 AS card1, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1, TransactionDT AS TransactionDT FROM test_transaction),
a AS (SELECT split, card1, avg(TransactionDT) AS m FROM p WHERE card1 IS NOT NULL GROUP BY ALL),
b AS (SELECT split, addr1, avg(TransactionDT) AS m FROM p WHERE addr1 IS NOT NULL GROUP BY ALL)
SELECT p.TransactionID, p.split, (p.card1 - a.m)::DOUBLE AS card1, (p.addr1 - b.m)::DOUBLE AS addr1
FROM p LEFT JOIN a ON p.split = a.split AND p.card1 = a.card1
       LEFT JOIN b ON p.split = b.split AND p.addr1 = b.addr1
