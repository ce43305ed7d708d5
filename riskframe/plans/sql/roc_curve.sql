-- ROC points of the amount, thinned of straight runs.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, isFraud AS isFraud, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt FROM train_transaction),
c AS (SELECT TransactionAmt AS x, count(*) FILTER (WHERE isFraud = 1) AS pos, count(*) FILTER (WHERE isFraud = 0) AS neg
      FROM t WHERE TransactionAmt IS NOT NULL GROUP BY 1),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c),
pts AS (SELECT x, sum(pos) OVER (ORDER BY x DESC) AS tp, sum(neg) OVER (ORDER BY x DESC) AS fp, row_number() OVER (ORDER BY x DESC) AS i FROM c
        UNION ALL SELECT NULL, 0, 0, 0),
nb AS (SELECT *, lag(tp) OVER (ORDER BY i) AS tp0, lag(fp) OVER (ORDER BY i) AS fp0, lead(tp) OVER (ORDER BY i) AS tp2,
              lead(fp) OVER (ORDER BY i) AS fp2, max(i) OVER () AS last FROM pts),
k AS (SELECT * FROM nb WHERE i = 0 OR i = last OR NOT (tp - tp0 = tp2 - tp AND fp - fp0 = fp2 - fp))
SELECT (row_number() OVER (ORDER BY i) - 1)::INT AS seq, x AS threshold, fp / N AS fpr, tp / P AS tpr FROM k, tot
