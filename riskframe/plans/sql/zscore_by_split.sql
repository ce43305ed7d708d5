-- Amount, C1, D1 standardised within each split.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1 FROM test_transaction),
s AS (SELECT split, avg(TransactionAmt) AS ma, stddev_samp(TransactionAmt) AS sa, avg(C1) AS mc, stddev_samp(C1) AS sc,
             avg(D1) AS md, stddev_samp(D1) AS sd FROM p GROUP BY split)
SELECT TransactionID, p.split,
  CASE WHEN sa <> 0 THEN (TransactionAmt - ma) / sa END AS TransactionAmt,
  CASE WHEN sc <> 0 THEN (C1 - mc) / sc END AS C1,
  CASE WHEN sd <> 0 THEN (D1 - md) / sd END AS D1
FROM p JOIN s ON p.split = s.split
