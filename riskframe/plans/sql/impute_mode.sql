-- Missing match flags as the most frequent train value (smallest on a tie).
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, M1 AS M1, M2 AS M2, M3 AS M3, M4 AS M4, M5 AS M5, M6 AS M6, M7 AS M7, M8 AS M8, M9 AS M9 FROM train_transaction),
m AS (SELECT (SELECT M1 FROM t WHERE M1 IS NOT NULL GROUP BY M1 ORDER BY count(*) DESC, M1 LIMIT 1) AS mode_M1, (SELECT M2 FROM t WHERE M2 IS NOT NULL GROUP BY M2 ORDER BY count(*) DESC, M2 LIMIT 1) AS mode_M2, (SELECT M3 FROM t WHERE M3 IS NOT NULL GROUP BY M3 ORDER BY count(*) DESC, M3 LIMIT 1) AS mode_M3, (SELECT M4 FROM t WHERE M4 IS NOT NULL GROUP BY M4 ORDER BY count(*) DESC, M4 LIMIT 1) AS mode_M4, (SELECT M5 FROM t WHERE M5 IS NOT NULL GROUP BY M5 ORDER BY count(*) DESC, M5 LIMIT 1) AS mode_M5, (SELECT M6 FROM t WHERE M6 IS NOT NULL GROUP BY M6 ORDER BY count(*) DESC, M6 LIMIT 1) AS mode_M6, (SELECT M7 FROM t WHERE M7 IS NOT NULL GROUP BY M7 ORDER BY count(*) DESC, M7 LIMIT 1) AS mode_M7, (SELECT M8 FROM t WHERE M8 IS NOT NULL GROUP BY M8 ORDER BY count(*) DESC, M8 LIMIT 1) AS mode_M8, (SELECT M9 FROM t WHERE M9 IS NOT NULL GROUP BY M9 ORDER BY count(*) DESC, M9 LIMIT 1) AS mode_M9)
SELECT TransactionID, coalesce(M1, mode_M1) AS M1, coalesce(M2, mode_M2) AS M2, coalesce(M3, mode_M3) AS M3, coalesce(M4, mode_M4) AS M4, coalesce(M5, mode_M5) AS M5, coalesce(M6, mode_M6) AS M6, coalesce(M7, mode_M7) AS M7, coalesce(M8, mode_M8) AS M8, coalesce(M9, mode_M9) AS M9 FROM t, m
