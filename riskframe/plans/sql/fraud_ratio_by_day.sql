-- Frauds, non-frauds and ratio for every day of month from the smallest to the largest.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, isFraud AS isFraud, TransactionDT AS TransactionDT FROM train_transaction),
d AS (SELECT day((TIMESTAMP '2017-12-01 00:00:00' + TransactionDT * INTERVAL 1 SECOND))::INT AS day, isFraud FROM t),
c AS (SELECT day, count(*) FILTER (WHERE isFraud = 1) AS positives, count(*) FILTER (WHERE isFraud = 0) AS negatives FROM d GROUP BY day),
r AS (SELECT unnest(range(min(day), max(day) + 1))::INT AS day FROM d)
SELECT r.day, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives,
  CASE WHEN coalesce(negatives, 0) = 0 THEN 0.0 ELSE 100.0 * positives / negatives END AS ratio,
  coalesce(positives, 0) > 0 AND coalesce(positives, 0) < coalesce(negatives, 0) AS eligible
FROM r LEFT JOIN c ON r.day = c.day
