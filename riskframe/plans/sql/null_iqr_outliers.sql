-- Values outside the interquartile fences as NULL.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, (CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END) AS dist1 FROM train_transaction),
q AS (SELECT quantile_cont(TransactionAmt, 0.25) AS a25, quantile_cont(TransactionAmt, 0.75) AS a75,
             quantile_cont(dist1, 0.25) AS d25, quantile_cont(dist1, 0.75) AS d75 FROM t)
SELECT TransactionID,
  CASE WHEN TransactionAmt >= a25 - 1.5 * (a75 - a25) AND TransactionAmt <= a75 + 1.5 * (a75 - a25) THEN TransactionAmt END AS TransactionAmt,
  CASE WHEN dist1 >= d25 - 1.5 * (d75 - d25) AND dist1 <= d75 + 1.5 * (d75 - d25) THEN dist1 END AS dist1
FROM t, q
