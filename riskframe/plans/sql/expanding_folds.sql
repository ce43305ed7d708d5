-- Expanding folds: train [0, t), test [t, t + s).
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, TransactionDT AS TransactionDT FROM train_transaction),
r AS (SELECT TransactionID, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS pos FROM t),
n AS (SELECT count(*) AS n, count(*) // 6 AS s FROM t),
f AS (SELECT (row_number() OVER (ORDER BY cut) - 1)::INT AS fold, cut, s FROM
        (SELECT unnest(range(2 * s - s + n % 6, n - s + 1, s)) AS cut, s FROM n))
SELECT TransactionID, fold, 'train' AS role FROM r JOIN f ON pos < cut
UNION ALL
SELECT TransactionID, fold, 'test' FROM r JOIN f ON pos >= cut AND pos < cut + s
