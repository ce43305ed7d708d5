-- AUC of amount, C1 and D1 against the label (ties half).
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, isFraud AS isFraud, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1 FROM train_transaction),
l AS (SELECT 'TransactionAmt' AS feature, isFraud, TransactionAmt AS v FROM t UNION ALL SELECT 'C1', isFraud, C1 FROM t
      UNION ALL SELECT 'D1', isFraud, D1 FROM t),
r AS (SELECT feature, isFraud, rank() OVER (PARTITION BY feature ORDER BY v) AS lo, count(*) OVER (PARTITION BY feature, v) AS ties
      FROM l WHERE v IS NOT NULL),
a AS (SELECT feature, count(*) FILTER (WHERE isFraud = 1) AS P, count(*) FILTER (WHERE isFraud = 0) AS N,
             sum(CASE WHEN isFraud = 1 THEN lo + (ties - 1) / 2.0 END) AS rs FROM r GROUP BY feature)
SELECT feature, P AS positives, N AS negatives, CASE WHEN P > 0 AND N > 0 THEN (rs - P * (P + 1) / 2.0) / (P * N) END AS auc FROM a
