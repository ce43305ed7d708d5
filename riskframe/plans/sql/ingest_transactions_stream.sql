-- The ingested table: one row per distinct transaction.
WITH tr AS (SELECT DISTINCT TransactionID, 'train' AS split, isFraud, TransactionDT, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, ProductCD, card1 FROM train_transaction),
te AS (SELECT DISTINCT TransactionID, 'test' AS split, NULL::BIGINT AS isFraud, TransactionDT, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, ProductCD, card1 FROM test_transaction)
SELECT *, (TransactionDT // 86400)::BIGINT AS day_index FROM (SELECT * FROM tr UNION ALL SELECT * FROM te)
