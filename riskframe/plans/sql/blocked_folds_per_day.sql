-- Five-block folds inside each day.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, TransactionDT AS TransactionDT FROM train_transaction),
r AS (SELECT TransactionID, TransactionDT // 86400 AS day_index,
             row_number() OVER (PARTITION BY TransactionDT // 86400 ORDER BY TransactionDT, TransactionID) - 1 AS pos,
             count(*) OVER (PARTITION BY TransactionDT // 86400) AS n FROM t),
b AS (SELECT *, n // 5 AS b FROM r)
SELECT TransactionID, day_index::BIGINT AS day_index, (pos // b)::INT AS fold,
       CASE WHEN pos % b < floor(0.8 * b) THEN 'train' ELSE 'test' END AS role
FROM b WHERE b > 0 AND pos < 5 * b
