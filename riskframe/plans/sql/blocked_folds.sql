-- Five disjoint blocks, 80% train then test.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, TransactionDT AS TransactionDT FROM train_transaction),
r AS (SELECT TransactionID, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS pos, count(*) OVER () AS n FROM t),
b AS (SELECT *, n // 5 AS b FROM r)
SELECT TransactionID, (pos // b)::INT AS fold,
       CASE WHEN pos % b < floor(0.8 * b) THEN 'train' ELSE 'test' END AS role
FROM b WHERE pos < 5 * b
