-- Mean and sample sd of amounts per card1 within each split.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, card1 AS card1, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, card1 AS card1, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt FROM test_transaction),
g AS (SELECT split, card1, avg(TransactionAmt) AS m, stddev_samp(TransactionAmt) AS s FROM p WHERE card1 IS NOT NULL GROUP BY ALL)
SELECT p.TransactionID, p.split, g.m AS card1_TransactionAmt_mean, g.s AS card1_TransactionAmt_std
FROM p LEFT JOIN g ON p.split = g.split AND p.card1 = g.card1
