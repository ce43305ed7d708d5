-- Day of month cut at 70% of the distinct days.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, TransactionDT AS TransactionDT FROM train_transaction),
d AS (SELECT TransactionID, day((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND))::INT AS day FROM t),
k AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS i, count(*) OVER () AS n FROM (SELECT DISTINCT day FROM d)),
c AS (SELECT day AS cut FROM k WHERE i = ceil(0.7 * n))
SELECT TransactionID, day, cut, CASE WHEN day <= cut THEN 'train' ELSE 'valid' END AS role FROM d, c
