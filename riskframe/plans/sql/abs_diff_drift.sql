-- Sum of |train - test| per D column over id-order pairs, min-max scaled.
WITH a AS (SELECT *, row_number() OVER (ORDER BY TransactionID) AS i FROM (SELECT DISTINCT TransactionID AS TransactionID, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1, (CASE WHEN isnan(D2) THEN NULL ELSE D2 END) AS D2, (CASE WHEN isnan(D3) THEN NULL ELSE D3 END) AS D3, (CASE WHEN isnan(D4) THEN NULL ELSE D4 END) AS D4, (CASE WHEN isnan(D5) THEN NULL ELSE D5 END) AS D5, (CASE WHEN isnan(D6) THEN NULL ELSE D6 END) AS D6, (CASE WHEN isnan(D7) THEN NULL ELSE D7 END) AS D7, (CASE WHEN isnan(D8) THEN NULL ELSE D8 END) AS D8, (CASE WHEN isnan(D9) THEN NULL ELSE D9 END) AS D9, (CASE WHEN isnan(D10) THEN NULL ELSE D10 END) AS D10, (CASE WHEN isnan(D11) THEN NULL ELSE D11 END) AS D11, (CASE WHEN isnan(D12) THEN NULL ELSE D12 END) AS D12, (CASE WHEN isnan(D13) THEN NULL ELSE D13 END) AS D13, (CASE WHEN isnan(D14) THEN NULL ELSE D14 END) AS D14, (CASE WHEN isnan(D15) THEN NULL ELSE D15 END) AS D15 FROM train_transaction)),
b AS (SELECT *, row_number() OVER (ORDER BY TransactionID) AS i FROM (SELECT DISTINCT TransactionID AS TransactionID, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1, (CASE WHEN isnan(D2) THEN NULL ELSE D2 END) AS D2, (CASE WHEN isnan(D3) THEN NULL ELSE D3 END) AS D3, (CASE WHEN isnan(D4) THEN NULL ELSE D4 END) AS D4, (CASE WHEN isnan(D5) THEN NULL ELSE D5 END) AS D5, (CASE WHEN isnan(D6) THEN NULL ELSE D6 END) AS D6, (CASE WHEN isnan(D7) THEN NULL ELSE D7 END) AS D7, (CASE WHEN isnan(D8) THEN NULL ELSE D8 END) AS D8, (CASE WHEN isnan(D9) THEN NULL ELSE D9 END) AS D9, (CASE WHEN isnan(D10) THEN NULL ELSE D10 END) AS D10, (CASE WHEN isnan(D11) THEN NULL ELSE D11 END) AS D11, (CASE WHEN isnan(D12) THEN NULL ELSE D12 END) AS D12, (CASE WHEN isnan(D13) THEN NULL ELSE D13 END) AS D13, (CASE WHEN isnan(D14) THEN NULL ELSE D14 END) AS D14, (CASE WHEN isnan(D15) THEN NULL ELSE D15 END) AS D15 FROM test_transaction)),
s AS (SELECT 'D1' AS feature, coalesce(sum(abs(a.D1 - b.D1)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D2' AS feature, coalesce(sum(abs(a.D2 - b.D2)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D3' AS feature, coalesce(sum(abs(a.D3 - b.D3)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D4' AS feature, coalesce(sum(abs(a.D4 - b.D4)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D5' AS feature, coalesce(sum(abs(a.D5 - b.D5)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D6' AS feature, coalesce(sum(abs(a.D6 - b.D6)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D7' AS feature, coalesce(sum(abs(a.D7 - b.D7)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D8' AS feature, coalesce(sum(abs(a.D8 - b.D8)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D9' AS feature, coalesce(sum(abs(a.D9 - b.D9)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D10' AS feature, coalesce(sum(abs(a.D10 - b.D10)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D11' AS feature, coalesce(sum(abs(a.D11 - b.D11)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D12' AS feature, coalesce(sum(abs(a.D12 - b.D12)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D13' AS feature, coalesce(sum(abs(a.D13 - b.D13)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D14' AS feature, coalesce(sum(abs(a.D14 - b.D14)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i
  UNION ALL SELECT 'D15' AS feature, coalesce(sum(abs(a.D15 - b.D15)), 0)::DOUBLE AS abs_diff FROM a JOIN b ON a.i = b.i),
m AS (SELECT min(abs_diff) AS lo, max(abs_diff) AS hi FROM s),
k AS (SELECT feature, abs_diff, CASE WHEN hi = lo THEN 0.0 ELSE (abs_diff - lo) / (hi - lo) END AS scaled FROM s, m)
SELECT feature, abs_diff, scaled, scaled >= avg(scaled) OVER () AS flagged FROM k
