-- Combined distinct transactions with their identity attributes.
WITH tr AS (SELECT DISTINCT 'train' AS split, TransactionID, isFraud, TransactionDT, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, ProductCD, card1 FROM train_transaction),
te AS (SELECT DISTINCT 'test' AS split, TransactionID, NULL::BIGINT AS isFraud, TransactionDT, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, ProductCD, card1 FROM test_transaction),
p AS (SELECT * FROM tr UNION ALL SELECT * FROM te),
i AS (SELECT DISTINCT 'train' AS split, TransactionID, DeviceType, id_31, DeviceInfo FROM train_identity
      UNION ALL SELECT DISTINCT 'test', TransactionID, DeviceType, id_31, DeviceInfo FROM test_identity)
SELECT p.TransactionID, p.split, isFraud, (TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND) AS ts, TransactionDT, TransactionAmt, ProductCD, card1,
       i.TransactionID IS NOT NULL AS has_identity, DeviceType, id_31, DeviceInfo
FROM p LEFT JOIN i ON p.TransactionID = i.TransactionID AND p.split = i.split
