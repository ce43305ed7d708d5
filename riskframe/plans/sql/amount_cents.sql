-- Fractional part of the amount, sign kept, half-even to 6 decimals.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt FROM test_transaction)
SELECT TransactionID, split, round_even(TransactionAmt - trunc(TransactionAmt), 6) AS TransactionAmt_fractional
FROM p
