-- KS distance of each D column (filled with -999) between train and test.
WITH a AS (SELECT DISTINCT TransactionID, coalesce((CASE WHEN isnan(D1) THEN NULL ELSE D1 END), -999) AS D1, coalesce((CASE WHEN isnan(D2) THEN NULL ELSE D2 END), -999) AS D2, coalesce((CASE WHEN isnan(D3) THEN NULL ELSE D3 END), -999) AS D3, coalesce((CASE WHEN isnan(D4) THEN NULL ELSE D4 END), -999) AS D4, coalesce((CASE WHEN isnan(D5) THEN NULL ELSE D5 END), -999) AS D5, coalesce((CASE WHEN isnan(D6) THEN NULL ELSE D6 END), -999) AS D6, coalesce((CASE WHEN isnan(D7) THEN NULL ELSE D7 END), -999) AS D7, coalesce((CASE WHEN isnan(D8) THEN NULL ELSE D8 END), -999) AS D8, coalesce((CASE WHEN isnan(D9) THEN NULL ELSE D9 END), -999) AS D9, coalesce((CASE WHEN isnan(D10) THEN NULL ELSE D10 END), -999) AS D10, coalesce((CASE WHEN isnan(D11) THEN NULL ELSE D11 END), -999) AS D11, coalesce((CASE WHEN isnan(D12) THEN NULL ELSE D12 END), -999) AS D12, coalesce((CASE WHEN isnan(D13) THEN NULL ELSE D13 END), -999) AS D13, coalesce((CASE WHEN isnan(D14) THEN NULL ELSE D14 END), -999) AS D14, coalesce((CASE WHEN isnan(D15) THEN NULL ELSE D15 END), -999) AS D15 FROM train_transaction),
b AS (SELECT DISTINCT TransactionID, coalesce((CASE WHEN isnan(D1) THEN NULL ELSE D1 END), -999) AS D1, coalesce((CASE WHEN isnan(D2) THEN NULL ELSE D2 END), -999) AS D2, coalesce((CASE WHEN isnan(D3) THEN NULL ELSE D3 END), -999) AS D3, coalesce((CASE WHEN isnan(D4) THEN NULL ELSE D4 END), -999) AS D4, coalesce((CASE WHEN isnan(D5) THEN NULL ELSE D5 END), -999) AS D5, coalesce((CASE WHEN isnan(D6) THEN NULL ELSE D6 END), -999) AS D6, coalesce((CASE WHEN isnan(D7) THEN NULL ELSE D7 END), -999) AS D7, coalesce((CASE WHEN isnan(D8) THEN NULL ELSE D8 END), -999) AS D8, coalesce((CASE WHEN isnan(D9) THEN NULL ELSE D9 END), -999) AS D9, coalesce((CASE WHEN isnan(D10) THEN NULL ELSE D10 END), -999) AS D10, coalesce((CASE WHEN isnan(D11) THEN NULL ELSE D11 END), -999) AS D11, coalesce((CASE WHEN isnan(D12) THEN NULL ELSE D12 END), -999) AS D12, coalesce((CASE WHEN isnan(D13) THEN NULL ELSE D13 END), -999) AS D13, coalesce((CASE WHEN isnan(D14) THEN NULL ELSE D14 END), -999) AS D14, coalesce((CASE WHEN isnan(D15) THEN NULL ELSE D15 END), -999) AS D15 FROM test_transaction),
l AS (SELECT 'D1' AS feature, 'a' AS side, D1 AS v FROM a UNION ALL SELECT 'D1', 'b', D1 FROM b
  UNION ALL SELECT 'D2' AS feature, 'a' AS side, D2 AS v FROM a UNION ALL SELECT 'D2', 'b', D2 FROM b
  UNION ALL SELECT 'D3' AS feature, 'a' AS side, D3 AS v FROM a UNION ALL SELECT 'D3', 'b', D3 FROM b
  UNION ALL SELECT 'D4' AS feature, 'a' AS side, D4 AS v FROM a UNION ALL SELECT 'D4', 'b', D4 FROM b
  UNION ALL SELECT 'D5' AS feature, 'a' AS side, D5 AS v FROM a UNION ALL SELECT 'D5', 'b', D5 FROM b
  UNION ALL SELECT 'D6' AS feature, 'a' AS side, D6 AS v FROM a UNION ALL SELECT 'D6', 'b', D6 FROM b
  UNION ALL SELECT 'D7' AS feature, 'a' AS side, D7 AS v FROM a UNION ALL SELECT 'D7', 'b', D7 FROM b
  UNION ALL SELECT 'D8' AS feature, 'a' AS side, D8 AS v FROM a UNION ALL SELECT 'D8', 'b', D8 FROM b
  UNION ALL SELECT 'D9' AS feature, 'a' AS side, D9 AS v FROM a UNION ALL SELECT 'D9', 'b', D9 FROM b
  UNION ALL SELECT 'D10' AS feature, 'a' AS side, D10 AS v FROM a UNION ALL SELECT 'D10', 'b', D10 FROM b
  UNION ALL SELECT 'D11' AS feature, 'a' AS side, D11 AS v FROM a UNION ALL SELECT 'D11', 'b', D11 FROM b
  UNION ALL SELECT 'D12' AS feature, 'a' AS side, D12 AS v FROM a UNION ALL SELECT 'D12', 'b', D12 FROM b
  UNION ALL SELECT 'D13' AS feature, 'a' AS side, D13 AS v FROM a UNION ALL SELECT 'D13', 'b', D13 FROM b
  UNION ALL SELECT 'D14' AS feature, 'a' AS side, D14 AS v FROM a UNION ALL SELECT 'D14', 'b', D14 FROM b
  UNION ALL SELECT 'D15' AS feature, 'a' AS side, D15 AS v FROM a UNION ALL SELECT 'D15', 'b', D15 FROM b),
c AS (SELECT feature, v, count(*) FILTER (WHERE side = 'a') AS ca, count(*) FILTER (WHERE side = 'b') AS cb FROM l GROUP BY ALL),
s AS (SELECT feature, sum(ca) OVER w / sum(ca) OVER (PARTITION BY feature) AS fa, sum(cb) OVER w / sum(cb) OVER (PARTITION BY feature) AS fb,
             sum(ca) OVER (PARTITION BY feature) AS n, sum(cb) OVER (PARTITION BY feature) AS m
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY v)),
d AS (SELECT feature, max(abs(fa - fb)) AS ks_d, any_value(n) AS n, any_value(m) AS m FROM s GROUP BY feature)
SELECT feature, ks_d, least(0, ln(2) - 2 * ks_d * ks_d * n * m / (n + m)) AS ln_p, least(0, ln(2) - 2 * ks_d * ks_d * n * m / (n + m)) < -745 AS flagged FROM d
