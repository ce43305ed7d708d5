-- Day-run classes against month-run classes with margins.
WITH s AS (SELECT DISTINCT * FROM run_scores),
w AS (SELECT TransactionID, max(isFraud) FILTER (WHERE run_name = 'by_day') AS a, max(isFraud) FILTER (WHERE run_name = 'by_month') AS b
      FROM s GROUP BY 1),
c AS (SELECT (a >= 0.5)::INT AS actual, (b >= 0.5)::INT AS predicted FROM w WHERE a IS NOT NULL AND b IS NOT NULL),
g AS (SELECT coalesce(actual::VARCHAR, 'All') AS actual, coalesce(predicted::VARCHAR, 'All') AS predicted, count(*) AS n
      FROM c GROUP BY CUBE (actual, predicted)),
k AS (SELECT a.x AS actual, b.x AS predicted FROM (VALUES ('0'), ('1'), ('All')) a(x), (VALUES ('0'), ('1'), ('All')) b(x))
SELECT k.actual, k.predicted, coalesce(g.n, 0) AS count FROM k LEFT JOIN g ON k.actual = g.actual AND k.predicted = g.predicted
