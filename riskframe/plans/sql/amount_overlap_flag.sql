-- 1 when an equal amount occurs in the other table.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt FROM test_transaction),
s AS (SELECT TransactionAmt, bool_or(split = 'train') AS in_train, bool_or(split = 'test') AS in_test FROM p GROUP BY TransactionAmt)
SELECT p.TransactionID, p.split, (CASE WHEN p.split = 'train' THEN s.in_test ELSE s.in_train END)::INT AS TransactionAmt_check
FROM p JOIN s ON p.TransactionAmt IS NOT DISTINCT FROM s.TransactionAmt
