-- Sine/cosine of day (period 31), hour (23) and weekday (6).
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, TransactionDT AS TransactionDT FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, TransactionDT AS TransactionDT FROM test_transaction),
c AS (SELECT TransactionID, split, day((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND)) AS d, hour((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND)) AS h, isodow((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND)) - 1 AS w FROM p)
SELECT TransactionID, split,
       sin(d * (2 * pi() / 31)) AS day_sin, cos(d * (2 * pi() / 31)) AS day_cos,
       sin(h * (2 * pi() / 23)) AS hour_sin, cos(h * (2 * pi() / 23)) AS hour_cos,
       sin(w * (2 * pi() / 6)) AS dow_sin, cos(w * (2 * pi() / 6)) AS dow_cos
FROM c
