-- Non-finite doubles as NULL.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, TransactionAmt, D3, dist1, V126 FROM train_transaction
  UNION ALL SELECT DISTINCT 'test', TransactionID, TransactionAmt, D3, dist1, V126 FROM test_transaction)
SELECT TransactionID, split, CASE WHEN isfinite(TransactionAmt) THEN TransactionAmt END AS TransactionAmt, CASE WHEN isfinite(D3) THEN D3 END AS D3, CASE WHEN isfinite(dist1) THEN dist1 END AS dist1, CASE WHEN isfinite(V126) THEN V126 END AS V126 FROM p
