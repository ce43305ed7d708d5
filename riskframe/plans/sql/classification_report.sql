-- Precision, recall, F1 and support of the month run against the day run.
WITH s AS (SELECT DISTINCT * FROM run_scores),
w AS (SELECT TransactionID, max(isFraud) FILTER (WHERE run_name = 'by_day') AS a, max(isFraud) FILTER (WHERE run_name = 'by_month') AS b
      FROM s GROUP BY 1),
c AS (SELECT (a >= 0.5)::INT AS actual, (b >= 0.5)::INT AS predicted FROM w WHERE a IS NOT NULL AND b IS NOT NULL),
m AS (SELECT count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn,
             count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp, count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn FROM c),
k AS (SELECT coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0, tn + fp AS s0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1, tp + fn AS s1,
             coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS acc, tp + tn + fp + fn AS n FROM m),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM k)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f
