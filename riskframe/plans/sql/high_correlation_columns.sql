-- Largest |r| with an earlier column, flagged above 0.95.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(C2) THEN NULL ELSE C2 END) AS C2, (CASE WHEN isnan(C3) THEN NULL ELSE C3 END) AS C3, (CASE WHEN isnan(C4) THEN NULL ELSE C4 END) AS C4, (CASE WHEN isnan(C5) THEN NULL ELSE C5 END) AS C5, (CASE WHEN isnan(C6) THEN NULL ELSE C6 END) AS C6, (CASE WHEN isnan(C7) THEN NULL ELSE C7 END) AS C7, (CASE WHEN isnan(C8) THEN NULL ELSE C8 END) AS C8, (CASE WHEN isnan(C9) THEN NULL ELSE C9 END) AS C9, (CASE WHEN isnan(C10) THEN NULL ELSE C10 END) AS C10, (CASE WHEN isnan(C11) THEN NULL ELSE C11 END) AS C11, (CASE WHEN isnan(C12) THEN NULL ELSE C12 END) AS C12, (CASE WHEN isnan(C13) THEN NULL ELSE C13 END) AS C13, (CASE WHEN isnan(C14) THEN NULL ELSE C14 END) AS C14, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1, (CASE WHEN isnan(D2) THEN NULL ELSE D2 END) AS D2, (CASE WHEN isnan(D3) THEN NULL ELSE D3 END) AS D3, (CASE WHEN isnan(D4) THEN NULL ELSE D4 END) AS D4, (CASE WHEN isnan(D5) THEN NULL ELSE D5 END) AS D5, (CASE WHEN isnan(D6) THEN NULL ELSE D6 END) AS D6, (CASE WHEN isnan(D7) THEN NULL ELSE D7 END) AS D7, (CASE WHEN isnan(D8) THEN NULL ELSE D8 END) AS D8, (CASE WHEN isnan(D9) THEN NULL ELSE D9 END) AS D9, (CASE WHEN isnan(D10) THEN NULL ELSE D10 END) AS D10, (CASE WHEN isnan(D11) THEN NULL ELSE D11 END) AS D11, (CASE WHEN isnan(D12) THEN NULL ELSE D12 END) AS D12, (CASE WHEN isnan(D13) THEN NULL ELSE D13 END) AS D13, (CASE WHEN isnan(D14) THEN NULL ELSE D14 END) AS D14, (CASE WHEN isnan(D15) THEN NULL ELSE D15 END) AS D15 FROM train_transaction),
p AS (SELECT 'C1' AS feature_a, 'C2' AS feature_b, 0 AS ia, 1 AS ib, regr_count(C2, C1) AS n, CASE WHEN regr_sxx(C2, C1) > 0 AND regr_syy(C2, C1) > 0 THEN corr(C2, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C3' AS feature_b, 0 AS ia, 2 AS ib, regr_count(C3, C1) AS n, CASE WHEN regr_sxx(C3, C1) > 0 AND regr_syy(C3, C1) > 0 THEN corr(C3, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C4' AS feature_b, 0 AS ia, 3 AS ib, regr_count(C4, C1) AS n, CASE WHEN regr_sxx(C4, C1) > 0 AND regr_syy(C4, C1) > 0 THEN corr(C4, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C5' AS feature_b, 0 AS ia, 4 AS ib, regr_count(C5, C1) AS n, CASE WHEN regr_sxx(C5, C1) > 0 AND regr_syy(C5, C1) > 0 THEN corr(C5, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C6' AS feature_b, 0 AS ia, 5 AS ib, regr_count(C6, C1) AS n, CASE WHEN regr_sxx(C6, C1) > 0 AND regr_syy(C6, C1) > 0 THEN corr(C6, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C7' AS feature_b, 0 AS ia, 6 AS ib, regr_count(C7, C1) AS n, CASE WHEN regr_sxx(C7, C1) > 0 AND regr_syy(C7, C1) > 0 THEN corr(C7, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C8' AS feature_b, 0 AS ia, 7 AS ib, regr_count(C8, C1) AS n, CASE WHEN regr_sxx(C8, C1) > 0 AND regr_syy(C8, C1) > 0 THEN corr(C8, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C9' AS feature_b, 0 AS ia, 8 AS ib, regr_count(C9, C1) AS n, CASE WHEN regr_sxx(C9, C1) > 0 AND regr_syy(C9, C1) > 0 THEN corr(C9, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C10' AS feature_b, 0 AS ia, 9 AS ib, regr_count(C10, C1) AS n, CASE WHEN regr_sxx(C10, C1) > 0 AND regr_syy(C10, C1) > 0 THEN corr(C10, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C11' AS feature_b, 0 AS ia, 10 AS ib, regr_count(C11, C1) AS n, CASE WHEN regr_sxx(C11, C1) > 0 AND regr_syy(C11, C1) > 0 THEN corr(C11, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C12' AS feature_b, 0 AS ia, 11 AS ib, regr_count(C12, C1) AS n, CASE WHEN regr_sxx(C12, C1) > 0 AND regr_syy(C12, C1) > 0 THEN corr(C12, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C13' AS feature_b, 0 AS ia, 12 AS ib, regr_count(C13, C1) AS n, CASE WHEN regr_sxx(C13, C1) > 0 AND regr_syy(C13, C1) > 0 THEN corr(C13, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'C14' AS feature_b, 0 AS ia, 13 AS ib, regr_count(C14, C1) AS n, CASE WHEN regr_sxx(C14, C1) > 0 AND regr_syy(C14, C1) > 0 THEN corr(C14, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D1' AS feature_b, 0 AS ia, 14 AS ib, regr_count(D1, C1) AS n, CASE WHEN regr_sxx(D1, C1) > 0 AND regr_syy(D1, C1) > 0 THEN corr(D1, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D2' AS feature_b, 0 AS ia, 15 AS ib, regr_count(D2, C1) AS n, CASE WHEN regr_sxx(D2, C1) > 0 AND regr_syy(D2, C1) > 0 THEN corr(D2, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D3' AS feature_b, 0 AS ia, 16 AS ib, regr_count(D3, C1) AS n, CASE WHEN regr_sxx(D3, C1) > 0 AND regr_syy(D3, C1) > 0 THEN corr(D3, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D4' AS feature_b, 0 AS ia, 17 AS ib, regr_count(D4, C1) AS n, CASE WHEN regr_sxx(D4, C1) > 0 AND regr_syy(D4, C1) > 0 THEN corr(D4, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D5' AS feature_b, 0 AS ia, 18 AS ib, regr_count(D5, C1) AS n, CASE WHEN regr_sxx(D5, C1) > 0 AND regr_syy(D5, C1) > 0 THEN corr(D5, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D6' AS feature_b, 0 AS ia, 19 AS ib, regr_count(D6, C1) AS n, CASE WHEN regr_sxx(D6, C1) > 0 AND regr_syy(D6, C1) > 0 THEN corr(D6, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D7' AS feature_b, 0 AS ia, 20 AS ib, regr_count(D7, C1) AS n, CASE WHEN regr_sxx(D7, C1) > 0 AND regr_syy(D7, C1) > 0 THEN corr(D7, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D8' AS feature_b, 0 AS ia, 21 AS ib, regr_count(D8, C1) AS n, CASE WHEN regr_sxx(D8, C1) > 0 AND regr_syy(D8, C1) > 0 THEN corr(D8, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D9' AS feature_b, 0 AS ia, 22 AS ib, regr_count(D9, C1) AS n, CASE WHEN regr_sxx(D9, C1) > 0 AND regr_syy(D9, C1) > 0 THEN corr(D9, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D10' AS feature_b, 0 AS ia, 23 AS ib, regr_count(D10, C1) AS n, CASE WHEN regr_sxx(D10, C1) > 0 AND regr_syy(D10, C1) > 0 THEN corr(D10, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D11' AS feature_b, 0 AS ia, 24 AS ib, regr_count(D11, C1) AS n, CASE WHEN regr_sxx(D11, C1) > 0 AND regr_syy(D11, C1) > 0 THEN corr(D11, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D12' AS feature_b, 0 AS ia, 25 AS ib, regr_count(D12, C1) AS n, CASE WHEN regr_sxx(D12, C1) > 0 AND regr_syy(D12, C1) > 0 THEN corr(D12, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D13' AS feature_b, 0 AS ia, 26 AS ib, regr_count(D13, C1) AS n, CASE WHEN regr_sxx(D13, C1) > 0 AND regr_syy(D13, C1) > 0 THEN corr(D13, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D14' AS feature_b, 0 AS ia, 27 AS ib, regr_count(D14, C1) AS n, CASE WHEN regr_sxx(D14, C1) > 0 AND regr_syy(D14, C1) > 0 THEN corr(D14, C1) END AS r FROM t
  UNION ALL SELECT 'C1' AS feature_a, 'D15' AS feature_b, 0 AS ia, 28 AS ib, regr_count(D15, C1) AS n, CASE WHEN regr_sxx(D15, C1) > 0 AND regr_syy(D15, C1) > 0 THEN corr(D15, C1) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C3' AS feature_b, 1 AS ia, 2 AS ib, regr_count(C3, C2) AS n, CASE WHEN regr_sxx(C3, C2) > 0 AND regr_syy(C3, C2) > 0 THEN corr(C3, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C4' AS feature_b, 1 AS ia, 3 AS ib, regr_count(C4, C2) AS n, CASE WHEN regr_sxx(C4, C2) > 0 AND regr_syy(C4, C2) > 0 THEN corr(C4, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C5' AS feature_b, 1 AS ia, 4 AS ib, regr_count(C5, C2) AS n, CASE WHEN regr_sxx(C5, C2) > 0 AND regr_syy(C5, C2) > 0 THEN corr(C5, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C6' AS feature_b, 1 AS ia, 5 AS ib, regr_count(C6, C2) AS n, CASE WHEN regr_sxx(C6, C2) > 0 AND regr_syy(C6, C2) > 0 THEN corr(C6, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C7' AS feature_b, 1 AS ia, 6 AS ib, regr_count(C7, C2) AS n, CASE WHEN regr_sxx(C7, C2) > 0 AND regr_syy(C7, C2) > 0 THEN corr(C7, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C8' AS feature_b, 1 AS ia, 7 AS ib, regr_count(C8, C2) AS n, CASE WHEN regr_sxx(C8, C2) > 0 AND regr_syy(C8, C2) > 0 THEN corr(C8, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C9' AS feature_b, 1 AS ia, 8 AS ib, regr_count(C9, C2) AS n, CASE WHEN regr_sxx(C9, C2) > 0 AND regr_syy(C9, C2) > 0 THEN corr(C9, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C10' AS feature_b, 1 AS ia, 9 AS ib, regr_count(C10, C2) AS n, CASE WHEN regr_sxx(C10, C2) > 0 AND regr_syy(C10, C2) > 0 THEN corr(C10, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C11' AS feature_b, 1 AS ia, 10 AS ib, regr_count(C11, C2) AS n, CASE WHEN regr_sxx(C11, C2) > 0 AND regr_syy(C11, C2) > 0 THEN corr(C11, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C12' AS feature_b, 1 AS ia, 11 AS ib, regr_count(C12, C2) AS n, CASE WHEN regr_sxx(C12, C2) > 0 AND regr_syy(C12, C2) > 0 THEN corr(C12, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C13' AS feature_b, 1 AS ia, 12 AS ib, regr_count(C13, C2) AS n, CASE WHEN regr_sxx(C13, C2) > 0 AND regr_syy(C13, C2) > 0 THEN corr(C13, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'C14' AS feature_b, 1 AS ia, 13 AS ib, regr_count(C14, C2) AS n, CASE WHEN regr_sxx(C14, C2) > 0 AND regr_syy(C14, C2) > 0 THEN corr(C14, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D1' AS feature_b, 1 AS ia, 14 AS ib, regr_count(D1, C2) AS n, CASE WHEN regr_sxx(D1, C2) > 0 AND regr_syy(D1, C2) > 0 THEN corr(D1, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D2' AS feature_b, 1 AS ia, 15 AS ib, regr_count(D2, C2) AS n, CASE WHEN regr_sxx(D2, C2) > 0 AND regr_syy(D2, C2) > 0 THEN corr(D2, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D3' AS feature_b, 1 AS ia, 16 AS ib, regr_count(D3, C2) AS n, CASE WHEN regr_sxx(D3, C2) > 0 AND regr_syy(D3, C2) > 0 THEN corr(D3, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D4' AS feature_b, 1 AS ia, 17 AS ib, regr_count(D4, C2) AS n, CASE WHEN regr_sxx(D4, C2) > 0 AND regr_syy(D4, C2) > 0 THEN corr(D4, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D5' AS feature_b, 1 AS ia, 18 AS ib, regr_count(D5, C2) AS n, CASE WHEN regr_sxx(D5, C2) > 0 AND regr_syy(D5, C2) > 0 THEN corr(D5, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D6' AS feature_b, 1 AS ia, 19 AS ib, regr_count(D6, C2) AS n, CASE WHEN regr_sxx(D6, C2) > 0 AND regr_syy(D6, C2) > 0 THEN corr(D6, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D7' AS feature_b, 1 AS ia, 20 AS ib, regr_count(D7, C2) AS n, CASE WHEN regr_sxx(D7, C2) > 0 AND regr_syy(D7, C2) > 0 THEN corr(D7, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D8' AS feature_b, 1 AS ia, 21 AS ib, regr_count(D8, C2) AS n, CASE WHEN regr_sxx(D8, C2) > 0 AND regr_syy(D8, C2) > 0 THEN corr(D8, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D9' AS feature_b, 1 AS ia, 22 AS ib, regr_count(D9, C2) AS n, CASE WHEN regr_sxx(D9, C2) > 0 AND regr_syy(D9, C2) > 0 THEN corr(D9, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D10' AS feature_b, 1 AS ia, 23 AS ib, regr_count(D10, C2) AS n, CASE WHEN regr_sxx(D10, C2) > 0 AND regr_syy(D10, C2) > 0 THEN corr(D10, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D11' AS feature_b, 1 AS ia, 24 AS ib, regr_count(D11, C2) AS n, CASE WHEN regr_sxx(D11, C2) > 0 AND regr_syy(D11, C2) > 0 THEN corr(D11, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D12' AS feature_b, 1 AS ia, 25 AS ib, regr_count(D12, C2) AS n, CASE WHEN regr_sxx(D12, C2) > 0 AND regr_syy(D12, C2) > 0 THEN corr(D12, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D13' AS feature_b, 1 AS ia, 26 AS ib, regr_count(D13, C2) AS n, CASE WHEN regr_sxx(D13, C2) > 0 AND regr_syy(D13, C2) > 0 THEN corr(D13, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D14' AS feature_b, 1 AS ia, 27 AS ib, regr_count(D14, C2) AS n, CASE WHEN regr_sxx(D14, C2) > 0 AND regr_syy(D14, C2) > 0 THEN corr(D14, C2) END AS r FROM t
  UNION ALL SELECT 'C2' AS feature_a, 'D15' AS feature_b, 1 AS ia, 28 AS ib, regr_count(D15, C2) AS n, CASE WHEN regr_sxx(D15, C2) > 0 AND regr_syy(D15, C2) > 0 THEN corr(D15, C2) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'C4' AS feature_b, 2 AS ia, 3 AS ib, regr_count(C4, C3) AS n, CASE WHEN regr_sxx(C4, C3) > 0 AND regr_syy(C4, C3) > 0 THEN corr(C4, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'C5' AS feature_b, 2 AS ia, 4 AS ib, regr_count(C5, C3) AS n, CASE WHEN regr_sxx(C5, C3) > 0 AND regr_syy(C5, C3) > 0 THEN corr(C5, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'C6' AS feature_b, 2 AS ia, 5 AS ib, regr_count(C6, C3) AS n, CASE WHEN regr_sxx(C6, C3) > 0 AND regr_syy(C6, C3) > 0 THEN corr(C6, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'C7' AS feature_b, 2 AS ia, 6 AS ib, regr_count(C7, C3) AS n, CASE WHEN regr_sxx(C7, C3) > 0 AND regr_syy(C7, C3) > 0 THEN corr(C7, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'C8' AS feature_b, 2 AS ia, 7 AS ib, regr_count(C8, C3) AS n, CASE WHEN regr_sxx(C8, C3) > 0 AND regr_syy(C8, C3) > 0 THEN corr(C8, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'C9' AS feature_b, 2 AS ia, 8 AS ib, regr_count(C9, C3) AS n, CASE WHEN regr_sxx(C9, C3) > 0 AND regr_syy(C9, C3) > 0 THEN corr(C9, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'C10' AS feature_b, 2 AS ia, 9 AS ib, regr_count(C10, C3) AS n, CASE WHEN regr_sxx(C10, C3) > 0 AND regr_syy(C10, C3) > 0 THEN corr(C10, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'C11' AS feature_b, 2 AS ia, 10 AS ib, regr_count(C11, C3) AS n, CASE WHEN regr_sxx(C11, C3) > 0 AND regr_syy(C11, C3) > 0 THEN corr(C11, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'C12' AS feature_b, 2 AS ia, 11 AS ib, regr_count(C12, C3) AS n, CASE WHEN regr_sxx(C12, C3) > 0 AND regr_syy(C12, C3) > 0 THEN corr(C12, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'C13' AS feature_b, 2 AS ia, 12 AS ib, regr_count(C13, C3) AS n, CASE WHEN regr_sxx(C13, C3) > 0 AND regr_syy(C13, C3) > 0 THEN corr(C13, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'C14' AS feature_b, 2 AS ia, 13 AS ib, regr_count(C14, C3) AS n, CASE WHEN regr_sxx(C14, C3) > 0 AND regr_syy(C14, C3) > 0 THEN corr(C14, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D1' AS feature_b, 2 AS ia, 14 AS ib, regr_count(D1, C3) AS n, CASE WHEN regr_sxx(D1, C3) > 0 AND regr_syy(D1, C3) > 0 THEN corr(D1, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D2' AS feature_b, 2 AS ia, 15 AS ib, regr_count(D2, C3) AS n, CASE WHEN regr_sxx(D2, C3) > 0 AND regr_syy(D2, C3) > 0 THEN corr(D2, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D3' AS feature_b, 2 AS ia, 16 AS ib, regr_count(D3, C3) AS n, CASE WHEN regr_sxx(D3, C3) > 0 AND regr_syy(D3, C3) > 0 THEN corr(D3, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D4' AS feature_b, 2 AS ia, 17 AS ib, regr_count(D4, C3) AS n, CASE WHEN regr_sxx(D4, C3) > 0 AND regr_syy(D4, C3) > 0 THEN corr(D4, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D5' AS feature_b, 2 AS ia, 18 AS ib, regr_count(D5, C3) AS n, CASE WHEN regr_sxx(D5, C3) > 0 AND regr_syy(D5, C3) > 0 THEN corr(D5, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D6' AS feature_b, 2 AS ia, 19 AS ib, regr_count(D6, C3) AS n, CASE WHEN regr_sxx(D6, C3) > 0 AND regr_syy(D6, C3) > 0 THEN corr(D6, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D7' AS feature_b, 2 AS ia, 20 AS ib, regr_count(D7, C3) AS n, CASE WHEN regr_sxx(D7, C3) > 0 AND regr_syy(D7, C3) > 0 THEN corr(D7, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D8' AS feature_b, 2 AS ia, 21 AS ib, regr_count(D8, C3) AS n, CASE WHEN regr_sxx(D8, C3) > 0 AND regr_syy(D8, C3) > 0 THEN corr(D8, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D9' AS feature_b, 2 AS ia, 22 AS ib, regr_count(D9, C3) AS n, CASE WHEN regr_sxx(D9, C3) > 0 AND regr_syy(D9, C3) > 0 THEN corr(D9, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D10' AS feature_b, 2 AS ia, 23 AS ib, regr_count(D10, C3) AS n, CASE WHEN regr_sxx(D10, C3) > 0 AND regr_syy(D10, C3) > 0 THEN corr(D10, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D11' AS feature_b, 2 AS ia, 24 AS ib, regr_count(D11, C3) AS n, CASE WHEN regr_sxx(D11, C3) > 0 AND regr_syy(D11, C3) > 0 THEN corr(D11, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D12' AS feature_b, 2 AS ia, 25 AS ib, regr_count(D12, C3) AS n, CASE WHEN regr_sxx(D12, C3) > 0 AND regr_syy(D12, C3) > 0 THEN corr(D12, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D13' AS feature_b, 2 AS ia, 26 AS ib, regr_count(D13, C3) AS n, CASE WHEN regr_sxx(D13, C3) > 0 AND regr_syy(D13, C3) > 0 THEN corr(D13, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D14' AS feature_b, 2 AS ia, 27 AS ib, regr_count(D14, C3) AS n, CASE WHEN regr_sxx(D14, C3) > 0 AND regr_syy(D14, C3) > 0 THEN corr(D14, C3) END AS r FROM t
  UNION ALL SELECT 'C3' AS feature_a, 'D15' AS feature_b, 2 AS ia, 28 AS ib, regr_count(D15, C3) AS n, CASE WHEN regr_sxx(D15, C3) > 0 AND regr_syy(D15, C3) > 0 THEN corr(D15, C3) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'C5' AS feature_b, 3 AS ia, 4 AS ib, regr_count(C5, C4) AS n, CASE WHEN regr_sxx(C5, C4) > 0 AND regr_syy(C5, C4) > 0 THEN corr(C5, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'C6' AS feature_b, 3 AS ia, 5 AS ib, regr_count(C6, C4) AS n, CASE WHEN regr_sxx(C6, C4) > 0 AND regr_syy(C6, C4) > 0 THEN corr(C6, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'C7' AS feature_b, 3 AS ia, 6 AS ib, regr_count(C7, C4) AS n, CASE WHEN regr_sxx(C7, C4) > 0 AND regr_syy(C7, C4) > 0 THEN corr(C7, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'C8' AS feature_b, 3 AS ia, 7 AS ib, regr_count(C8, C4) AS n, CASE WHEN regr_sxx(C8, C4) > 0 AND regr_syy(C8, C4) > 0 THEN corr(C8, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'C9' AS feature_b, 3 AS ia, 8 AS ib, regr_count(C9, C4) AS n, CASE WHEN regr_sxx(C9, C4) > 0 AND regr_syy(C9, C4) > 0 THEN corr(C9, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'C10' AS feature_b, 3 AS ia, 9 AS ib, regr_count(C10, C4) AS n, CASE WHEN regr_sxx(C10, C4) > 0 AND regr_syy(C10, C4) > 0 THEN corr(C10, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'C11' AS feature_b, 3 AS ia, 10 AS ib, regr_count(C11, C4) AS n, CASE WHEN regr_sxx(C11, C4) > 0 AND regr_syy(C11, C4) > 0 THEN corr(C11, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'C12' AS feature_b, 3 AS ia, 11 AS ib, regr_count(C12, C4) AS n, CASE WHEN regr_sxx(C12, C4) > 0 AND regr_syy(C12, C4) > 0 THEN corr(C12, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'C13' AS feature_b, 3 AS ia, 12 AS ib, regr_count(C13, C4) AS n, CASE WHEN regr_sxx(C13, C4) > 0 AND regr_syy(C13, C4) > 0 THEN corr(C13, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'C14' AS feature_b, 3 AS ia, 13 AS ib, regr_count(C14, C4) AS n, CASE WHEN regr_sxx(C14, C4) > 0 AND regr_syy(C14, C4) > 0 THEN corr(C14, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D1' AS feature_b, 3 AS ia, 14 AS ib, regr_count(D1, C4) AS n, CASE WHEN regr_sxx(D1, C4) > 0 AND regr_syy(D1, C4) > 0 THEN corr(D1, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D2' AS feature_b, 3 AS ia, 15 AS ib, regr_count(D2, C4) AS n, CASE WHEN regr_sxx(D2, C4) > 0 AND regr_syy(D2, C4) > 0 THEN corr(D2, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D3' AS feature_b, 3 AS ia, 16 AS ib, regr_count(D3, C4) AS n, CASE WHEN regr_sxx(D3, C4) > 0 AND regr_syy(D3, C4) > 0 THEN corr(D3, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D4' AS feature_b, 3 AS ia, 17 AS ib, regr_count(D4, C4) AS n, CASE WHEN regr_sxx(D4, C4) > 0 AND regr_syy(D4, C4) > 0 THEN corr(D4, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D5' AS feature_b, 3 AS ia, 18 AS ib, regr_count(D5, C4) AS n, CASE WHEN regr_sxx(D5, C4) > 0 AND regr_syy(D5, C4) > 0 THEN corr(D5, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D6' AS feature_b, 3 AS ia, 19 AS ib, regr_count(D6, C4) AS n, CASE WHEN regr_sxx(D6, C4) > 0 AND regr_syy(D6, C4) > 0 THEN corr(D6, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D7' AS feature_b, 3 AS ia, 20 AS ib, regr_count(D7, C4) AS n, CASE WHEN regr_sxx(D7, C4) > 0 AND regr_syy(D7, C4) > 0 THEN corr(D7, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D8' AS feature_b, 3 AS ia, 21 AS ib, regr_count(D8, C4) AS n, CASE WHEN regr_sxx(D8, C4) > 0 AND regr_syy(D8, C4) > 0 THEN corr(D8, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D9' AS feature_b, 3 AS ia, 22 AS ib, regr_count(D9, C4) AS n, CASE WHEN regr_sxx(D9, C4) > 0 AND regr_syy(D9, C4) > 0 THEN corr(D9, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D10' AS feature_b, 3 AS ia, 23 AS ib, regr_count(D10, C4) AS n, CASE WHEN regr_sxx(D10, C4) > 0 AND regr_syy(D10, C4) > 0 THEN corr(D10, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D11' AS feature_b, 3 AS ia, 24 AS ib, regr_count(D11, C4) AS n, CASE WHEN regr_sxx(D11, C4) > 0 AND regr_syy(D11, C4) > 0 THEN corr(D11, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D12' AS feature_b, 3 AS ia, 25 AS ib, regr_count(D12, C4) AS n, CASE WHEN regr_sxx(D12, C4) > 0 AND regr_syy(D12, C4) > 0 THEN corr(D12, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D13' AS feature_b, 3 AS ia, 26 AS ib, regr_count(D13, C4) AS n, CASE WHEN regr_sxx(D13, C4) > 0 AND regr_syy(D13, C4) > 0 THEN corr(D13, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D14' AS feature_b, 3 AS ia, 27 AS ib, regr_count(D14, C4) AS n, CASE WHEN regr_sxx(D14, C4) > 0 AND regr_syy(D14, C4) > 0 THEN corr(D14, C4) END AS r FROM t
  UNION ALL SELECT 'C4' AS feature_a, 'D15' AS feature_b, 3 AS ia, 28 AS ib, regr_count(D15, C4) AS n, CASE WHEN regr_sxx(D15, C4) > 0 AND regr_syy(D15, C4) > 0 THEN corr(D15, C4) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'C6' AS feature_b, 4 AS ia, 5 AS ib, regr_count(C6, C5) AS n, CASE WHEN regr_sxx(C6, C5) > 0 AND regr_syy(C6, C5) > 0 THEN corr(C6, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'C7' AS feature_b, 4 AS ia, 6 AS ib, regr_count(C7, C5) AS n, CASE WHEN regr_sxx(C7, C5) > 0 AND regr_syy(C7, C5) > 0 THEN corr(C7, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'C8' AS feature_b, 4 AS ia, 7 AS ib, regr_count(C8, C5) AS n, CASE WHEN regr_sxx(C8, C5) > 0 AND regr_syy(C8, C5) > 0 THEN corr(C8, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'C9' AS feature_b, 4 AS ia, 8 AS ib, regr_count(C9, C5) AS n, CASE WHEN regr_sxx(C9, C5) > 0 AND regr_syy(C9, C5) > 0 THEN corr(C9, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'C10' AS feature_b, 4 AS ia, 9 AS ib, regr_count(C10, C5) AS n, CASE WHEN regr_sxx(C10, C5) > 0 AND regr_syy(C10, C5) > 0 THEN corr(C10, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'C11' AS feature_b, 4 AS ia, 10 AS ib, regr_count(C11, C5) AS n, CASE WHEN regr_sxx(C11, C5) > 0 AND regr_syy(C11, C5) > 0 THEN corr(C11, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'C12' AS feature_b, 4 AS ia, 11 AS ib, regr_count(C12, C5) AS n, CASE WHEN regr_sxx(C12, C5) > 0 AND regr_syy(C12, C5) > 0 THEN corr(C12, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'C13' AS feature_b, 4 AS ia, 12 AS ib, regr_count(C13, C5) AS n, CASE WHEN regr_sxx(C13, C5) > 0 AND regr_syy(C13, C5) > 0 THEN corr(C13, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'C14' AS feature_b, 4 AS ia, 13 AS ib, regr_count(C14, C5) AS n, CASE WHEN regr_sxx(C14, C5) > 0 AND regr_syy(C14, C5) > 0 THEN corr(C14, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D1' AS feature_b, 4 AS ia, 14 AS ib, regr_count(D1, C5) AS n, CASE WHEN regr_sxx(D1, C5) > 0 AND regr_syy(D1, C5) > 0 THEN corr(D1, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D2' AS feature_b, 4 AS ia, 15 AS ib, regr_count(D2, C5) AS n, CASE WHEN regr_sxx(D2, C5) > 0 AND regr_syy(D2, C5) > 0 THEN corr(D2, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D3' AS feature_b, 4 AS ia, 16 AS ib, regr_count(D3, C5) AS n, CASE WHEN regr_sxx(D3, C5) > 0 AND regr_syy(D3, C5) > 0 THEN corr(D3, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D4' AS feature_b, 4 AS ia, 17 AS ib, regr_count(D4, C5) AS n, CASE WHEN regr_sxx(D4, C5) > 0 AND regr_syy(D4, C5) > 0 THEN corr(D4, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D5' AS feature_b, 4 AS ia, 18 AS ib, regr_count(D5, C5) AS n, CASE WHEN regr_sxx(D5, C5) > 0 AND regr_syy(D5, C5) > 0 THEN corr(D5, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D6' AS feature_b, 4 AS ia, 19 AS ib, regr_count(D6, C5) AS n, CASE WHEN regr_sxx(D6, C5) > 0 AND regr_syy(D6, C5) > 0 THEN corr(D6, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D7' AS feature_b, 4 AS ia, 20 AS ib, regr_count(D7, C5) AS n, CASE WHEN regr_sxx(D7, C5) > 0 AND regr_syy(D7, C5) > 0 THEN corr(D7, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D8' AS feature_b, 4 AS ia, 21 AS ib, regr_count(D8, C5) AS n, CASE WHEN regr_sxx(D8, C5) > 0 AND regr_syy(D8, C5) > 0 THEN corr(D8, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D9' AS feature_b, 4 AS ia, 22 AS ib, regr_count(D9, C5) AS n, CASE WHEN regr_sxx(D9, C5) > 0 AND regr_syy(D9, C5) > 0 THEN corr(D9, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D10' AS feature_b, 4 AS ia, 23 AS ib, regr_count(D10, C5) AS n, CASE WHEN regr_sxx(D10, C5) > 0 AND regr_syy(D10, C5) > 0 THEN corr(D10, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D11' AS feature_b, 4 AS ia, 24 AS ib, regr_count(D11, C5) AS n, CASE WHEN regr_sxx(D11, C5) > 0 AND regr_syy(D11, C5) > 0 THEN corr(D11, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D12' AS feature_b, 4 AS ia, 25 AS ib, regr_count(D12, C5) AS n, CASE WHEN regr_sxx(D12, C5) > 0 AND regr_syy(D12, C5) > 0 THEN corr(D12, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D13' AS feature_b, 4 AS ia, 26 AS ib, regr_count(D13, C5) AS n, CASE WHEN regr_sxx(D13, C5) > 0 AND regr_syy(D13, C5) > 0 THEN corr(D13, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D14' AS feature_b, 4 AS ia, 27 AS ib, regr_count(D14, C5) AS n, CASE WHEN regr_sxx(D14, C5) > 0 AND regr_syy(D14, C5) > 0 THEN corr(D14, C5) END AS r FROM t
  UNION ALL SELECT 'C5' AS feature_a, 'D15' AS feature_b, 4 AS ia, 28 AS ib, regr_count(D15, C5) AS n, CASE WHEN regr_sxx(D15, C5) > 0 AND regr_syy(D15, C5) > 0 THEN corr(D15, C5) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'C7' AS feature_b, 5 AS ia, 6 AS ib, regr_count(C7, C6) AS n, CASE WHEN regr_sxx(C7, C6) > 0 AND regr_syy(C7, C6) > 0 THEN corr(C7, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'C8' AS feature_b, 5 AS ia, 7 AS ib, regr_count(C8, C6) AS n, CASE WHEN regr_sxx(C8, C6) > 0 AND regr_syy(C8, C6) > 0 THEN corr(C8, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'C9' AS feature_b, 5 AS ia, 8 AS ib, regr_count(C9, C6) AS n, CASE WHEN regr_sxx(C9, C6) > 0 AND regr_syy(C9, C6) > 0 THEN corr(C9, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'C10' AS feature_b, 5 AS ia, 9 AS ib, regr_count(C10, C6) AS n, CASE WHEN regr_sxx(C10, C6) > 0 AND regr_syy(C10, C6) > 0 THEN corr(C10, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'C11' AS feature_b, 5 AS ia, 10 AS ib, regr_count(C11, C6) AS n, CASE WHEN regr_sxx(C11, C6) > 0 AND regr_syy(C11, C6) > 0 THEN corr(C11, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'C12' AS feature_b, 5 AS ia, 11 AS ib, regr_count(C12, C6) AS n, CASE WHEN regr_sxx(C12, C6) > 0 AND regr_syy(C12, C6) > 0 THEN corr(C12, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'C13' AS feature_b, 5 AS ia, 12 AS ib, regr_count(C13, C6) AS n, CASE WHEN regr_sxx(C13, C6) > 0 AND regr_syy(C13, C6) > 0 THEN corr(C13, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'C14' AS feature_b, 5 AS ia, 13 AS ib, regr_count(C14, C6) AS n, CASE WHEN regr_sxx(C14, C6) > 0 AND regr_syy(C14, C6) > 0 THEN corr(C14, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D1' AS feature_b, 5 AS ia, 14 AS ib, regr_count(D1, C6) AS n, CASE WHEN regr_sxx(D1, C6) > 0 AND regr_syy(D1, C6) > 0 THEN corr(D1, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D2' AS feature_b, 5 AS ia, 15 AS ib, regr_count(D2, C6) AS n, CASE WHEN regr_sxx(D2, C6) > 0 AND regr_syy(D2, C6) > 0 THEN corr(D2, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D3' AS feature_b, 5 AS ia, 16 AS ib, regr_count(D3, C6) AS n, CASE WHEN regr_sxx(D3, C6) > 0 AND regr_syy(D3, C6) > 0 THEN corr(D3, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D4' AS feature_b, 5 AS ia, 17 AS ib, regr_count(D4, C6) AS n, CASE WHEN regr_sxx(D4, C6) > 0 AND regr_syy(D4, C6) > 0 THEN corr(D4, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D5' AS feature_b, 5 AS ia, 18 AS ib, regr_count(D5, C6) AS n, CASE WHEN regr_sxx(D5, C6) > 0 AND regr_syy(D5, C6) > 0 THEN corr(D5, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D6' AS feature_b, 5 AS ia, 19 AS ib, regr_count(D6, C6) AS n, CASE WHEN regr_sxx(D6, C6) > 0 AND regr_syy(D6, C6) > 0 THEN corr(D6, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D7' AS feature_b, 5 AS ia, 20 AS ib, regr_count(D7, C6) AS n, CASE WHEN regr_sxx(D7, C6) > 0 AND regr_syy(D7, C6) > 0 THEN corr(D7, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D8' AS feature_b, 5 AS ia, 21 AS ib, regr_count(D8, C6) AS n, CASE WHEN regr_sxx(D8, C6) > 0 AND regr_syy(D8, C6) > 0 THEN corr(D8, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D9' AS feature_b, 5 AS ia, 22 AS ib, regr_count(D9, C6) AS n, CASE WHEN regr_sxx(D9, C6) > 0 AND regr_syy(D9, C6) > 0 THEN corr(D9, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D10' AS feature_b, 5 AS ia, 23 AS ib, regr_count(D10, C6) AS n, CASE WHEN regr_sxx(D10, C6) > 0 AND regr_syy(D10, C6) > 0 THEN corr(D10, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D11' AS feature_b, 5 AS ia, 24 AS ib, regr_count(D11, C6) AS n, CASE WHEN regr_sxx(D11, C6) > 0 AND regr_syy(D11, C6) > 0 THEN corr(D11, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D12' AS feature_b, 5 AS ia, 25 AS ib, regr_count(D12, C6) AS n, CASE WHEN regr_sxx(D12, C6) > 0 AND regr_syy(D12, C6) > 0 THEN corr(D12, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D13' AS feature_b, 5 AS ia, 26 AS ib, regr_count(D13, C6) AS n, CASE WHEN regr_sxx(D13, C6) > 0 AND regr_syy(D13, C6) > 0 THEN corr(D13, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D14' AS feature_b, 5 AS ia, 27 AS ib, regr_count(D14, C6) AS n, CASE WHEN regr_sxx(D14, C6) > 0 AND regr_syy(D14, C6) > 0 THEN corr(D14, C6) END AS r FROM t
  UNION ALL SELECT 'C6' AS feature_a, 'D15' AS feature_b, 5 AS ia, 28 AS ib, regr_count(D15, C6) AS n, CASE WHEN regr_sxx(D15, C6) > 0 AND regr_syy(D15, C6) > 0 THEN corr(D15, C6) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'C8' AS feature_b, 6 AS ia, 7 AS ib, regr_count(C8, C7) AS n, CASE WHEN regr_sxx(C8, C7) > 0 AND regr_syy(C8, C7) > 0 THEN corr(C8, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'C9' AS feature_b, 6 AS ia, 8 AS ib, regr_count(C9, C7) AS n, CASE WHEN regr_sxx(C9, C7) > 0 AND regr_syy(C9, C7) > 0 THEN corr(C9, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'C10' AS feature_b, 6 AS ia, 9 AS ib, regr_count(C10, C7) AS n, CASE WHEN regr_sxx(C10, C7) > 0 AND regr_syy(C10, C7) > 0 THEN corr(C10, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'C11' AS feature_b, 6 AS ia, 10 AS ib, regr_count(C11, C7) AS n, CASE WHEN regr_sxx(C11, C7) > 0 AND regr_syy(C11, C7) > 0 THEN corr(C11, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'C12' AS feature_b, 6 AS ia, 11 AS ib, regr_count(C12, C7) AS n, CASE WHEN regr_sxx(C12, C7) > 0 AND regr_syy(C12, C7) > 0 THEN corr(C12, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'C13' AS feature_b, 6 AS ia, 12 AS ib, regr_count(C13, C7) AS n, CASE WHEN regr_sxx(C13, C7) > 0 AND regr_syy(C13, C7) > 0 THEN corr(C13, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'C14' AS feature_b, 6 AS ia, 13 AS ib, regr_count(C14, C7) AS n, CASE WHEN regr_sxx(C14, C7) > 0 AND regr_syy(C14, C7) > 0 THEN corr(C14, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D1' AS feature_b, 6 AS ia, 14 AS ib, regr_count(D1, C7) AS n, CASE WHEN regr_sxx(D1, C7) > 0 AND regr_syy(D1, C7) > 0 THEN corr(D1, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D2' AS feature_b, 6 AS ia, 15 AS ib, regr_count(D2, C7) AS n, CASE WHEN regr_sxx(D2, C7) > 0 AND regr_syy(D2, C7) > 0 THEN corr(D2, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D3' AS feature_b, 6 AS ia, 16 AS ib, regr_count(D3, C7) AS n, CASE WHEN regr_sxx(D3, C7) > 0 AND regr_syy(D3, C7) > 0 THEN corr(D3, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D4' AS feature_b, 6 AS ia, 17 AS ib, regr_count(D4, C7) AS n, CASE WHEN regr_sxx(D4, C7) > 0 AND regr_syy(D4, C7) > 0 THEN corr(D4, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D5' AS feature_b, 6 AS ia, 18 AS ib, regr_count(D5, C7) AS n, CASE WHEN regr_sxx(D5, C7) > 0 AND regr_syy(D5, C7) > 0 THEN corr(D5, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D6' AS feature_b, 6 AS ia, 19 AS ib, regr_count(D6, C7) AS n, CASE WHEN regr_sxx(D6, C7) > 0 AND regr_syy(D6, C7) > 0 THEN corr(D6, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D7' AS feature_b, 6 AS ia, 20 AS ib, regr_count(D7, C7) AS n, CASE WHEN regr_sxx(D7, C7) > 0 AND regr_syy(D7, C7) > 0 THEN corr(D7, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D8' AS feature_b, 6 AS ia, 21 AS ib, regr_count(D8, C7) AS n, CASE WHEN regr_sxx(D8, C7) > 0 AND regr_syy(D8, C7) > 0 THEN corr(D8, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D9' AS feature_b, 6 AS ia, 22 AS ib, regr_count(D9, C7) AS n, CASE WHEN regr_sxx(D9, C7) > 0 AND regr_syy(D9, C7) > 0 THEN corr(D9, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D10' AS feature_b, 6 AS ia, 23 AS ib, regr_count(D10, C7) AS n, CASE WHEN regr_sxx(D10, C7) > 0 AND regr_syy(D10, C7) > 0 THEN corr(D10, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D11' AS feature_b, 6 AS ia, 24 AS ib, regr_count(D11, C7) AS n, CASE WHEN regr_sxx(D11, C7) > 0 AND regr_syy(D11, C7) > 0 THEN corr(D11, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D12' AS feature_b, 6 AS ia, 25 AS ib, regr_count(D12, C7) AS n, CASE WHEN regr_sxx(D12, C7) > 0 AND regr_syy(D12, C7) > 0 THEN corr(D12, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D13' AS feature_b, 6 AS ia, 26 AS ib, regr_count(D13, C7) AS n, CASE WHEN regr_sxx(D13, C7) > 0 AND regr_syy(D13, C7) > 0 THEN corr(D13, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D14' AS feature_b, 6 AS ia, 27 AS ib, regr_count(D14, C7) AS n, CASE WHEN regr_sxx(D14, C7) > 0 AND regr_syy(D14, C7) > 0 THEN corr(D14, C7) END AS r FROM t
  UNION ALL SELECT 'C7' AS feature_a, 'D15' AS feature_b, 6 AS ia, 28 AS ib, regr_count(D15, C7) AS n, CASE WHEN regr_sxx(D15, C7) > 0 AND regr_syy(D15, C7) > 0 THEN corr(D15, C7) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'C9' AS feature_b, 7 AS ia, 8 AS ib, regr_count(C9, C8) AS n, CASE WHEN regr_sxx(C9, C8) > 0 AND regr_syy(C9, C8) > 0 THEN corr(C9, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'C10' AS feature_b, 7 AS ia, 9 AS ib, regr_count(C10, C8) AS n, CASE WHEN regr_sxx(C10, C8) > 0 AND regr_syy(C10, C8) > 0 THEN corr(C10, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'C11' AS feature_b, 7 AS ia, 10 AS ib, regr_count(C11, C8) AS n, CASE WHEN regr_sxx(C11, C8) > 0 AND regr_syy(C11, C8) > 0 THEN corr(C11, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'C12' AS feature_b, 7 AS ia, 11 AS ib, regr_count(C12, C8) AS n, CASE WHEN regr_sxx(C12, C8) > 0 AND regr_syy(C12, C8) > 0 THEN corr(C12, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'C13' AS feature_b, 7 AS ia, 12 AS ib, regr_count(C13, C8) AS n, CASE WHEN regr_sxx(C13, C8) > 0 AND regr_syy(C13, C8) > 0 THEN corr(C13, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'C14' AS feature_b, 7 AS ia, 13 AS ib, regr_count(C14, C8) AS n, CASE WHEN regr_sxx(C14, C8) > 0 AND regr_syy(C14, C8) > 0 THEN corr(C14, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D1' AS feature_b, 7 AS ia, 14 AS ib, regr_count(D1, C8) AS n, CASE WHEN regr_sxx(D1, C8) > 0 AND regr_syy(D1, C8) > 0 THEN corr(D1, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D2' AS feature_b, 7 AS ia, 15 AS ib, regr_count(D2, C8) AS n, CASE WHEN regr_sxx(D2, C8) > 0 AND regr_syy(D2, C8) > 0 THEN corr(D2, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D3' AS feature_b, 7 AS ia, 16 AS ib, regr_count(D3, C8) AS n, CASE WHEN regr_sxx(D3, C8) > 0 AND regr_syy(D3, C8) > 0 THEN corr(D3, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D4' AS feature_b, 7 AS ia, 17 AS ib, regr_count(D4, C8) AS n, CASE WHEN regr_sxx(D4, C8) > 0 AND regr_syy(D4, C8) > 0 THEN corr(D4, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D5' AS feature_b, 7 AS ia, 18 AS ib, regr_count(D5, C8) AS n, CASE WHEN regr_sxx(D5, C8) > 0 AND regr_syy(D5, C8) > 0 THEN corr(D5, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D6' AS feature_b, 7 AS ia, 19 AS ib, regr_count(D6, C8) AS n, CASE WHEN regr_sxx(D6, C8) > 0 AND regr_syy(D6, C8) > 0 THEN corr(D6, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D7' AS feature_b, 7 AS ia, 20 AS ib, regr_count(D7, C8) AS n, CASE WHEN regr_sxx(D7, C8) > 0 AND regr_syy(D7, C8) > 0 THEN corr(D7, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D8' AS feature_b, 7 AS ia, 21 AS ib, regr_count(D8, C8) AS n, CASE WHEN regr_sxx(D8, C8) > 0 AND regr_syy(D8, C8) > 0 THEN corr(D8, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D9' AS feature_b, 7 AS ia, 22 AS ib, regr_count(D9, C8) AS n, CASE WHEN regr_sxx(D9, C8) > 0 AND regr_syy(D9, C8) > 0 THEN corr(D9, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D10' AS feature_b, 7 AS ia, 23 AS ib, regr_count(D10, C8) AS n, CASE WHEN regr_sxx(D10, C8) > 0 AND regr_syy(D10, C8) > 0 THEN corr(D10, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D11' AS feature_b, 7 AS ia, 24 AS ib, regr_count(D11, C8) AS n, CASE WHEN regr_sxx(D11, C8) > 0 AND regr_syy(D11, C8) > 0 THEN corr(D11, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D12' AS feature_b, 7 AS ia, 25 AS ib, regr_count(D12, C8) AS n, CASE WHEN regr_sxx(D12, C8) > 0 AND regr_syy(D12, C8) > 0 THEN corr(D12, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D13' AS feature_b, 7 AS ia, 26 AS ib, regr_count(D13, C8) AS n, CASE WHEN regr_sxx(D13, C8) > 0 AND regr_syy(D13, C8) > 0 THEN corr(D13, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D14' AS feature_b, 7 AS ia, 27 AS ib, regr_count(D14, C8) AS n, CASE WHEN regr_sxx(D14, C8) > 0 AND regr_syy(D14, C8) > 0 THEN corr(D14, C8) END AS r FROM t
  UNION ALL SELECT 'C8' AS feature_a, 'D15' AS feature_b, 7 AS ia, 28 AS ib, regr_count(D15, C8) AS n, CASE WHEN regr_sxx(D15, C8) > 0 AND regr_syy(D15, C8) > 0 THEN corr(D15, C8) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'C10' AS feature_b, 8 AS ia, 9 AS ib, regr_count(C10, C9) AS n, CASE WHEN regr_sxx(C10, C9) > 0 AND regr_syy(C10, C9) > 0 THEN corr(C10, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'C11' AS feature_b, 8 AS ia, 10 AS ib, regr_count(C11, C9) AS n, CASE WHEN regr_sxx(C11, C9) > 0 AND regr_syy(C11, C9) > 0 THEN corr(C11, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'C12' AS feature_b, 8 AS ia, 11 AS ib, regr_count(C12, C9) AS n, CASE WHEN regr_sxx(C12, C9) > 0 AND regr_syy(C12, C9) > 0 THEN corr(C12, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'C13' AS feature_b, 8 AS ia, 12 AS ib, regr_count(C13, C9) AS n, CASE WHEN regr_sxx(C13, C9) > 0 AND regr_syy(C13, C9) > 0 THEN corr(C13, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'C14' AS feature_b, 8 AS ia, 13 AS ib, regr_count(C14, C9) AS n, CASE WHEN regr_sxx(C14, C9) > 0 AND regr_syy(C14, C9) > 0 THEN corr(C14, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D1' AS feature_b, 8 AS ia, 14 AS ib, regr_count(D1, C9) AS n, CASE WHEN regr_sxx(D1, C9) > 0 AND regr_syy(D1, C9) > 0 THEN corr(D1, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D2' AS feature_b, 8 AS ia, 15 AS ib, regr_count(D2, C9) AS n, CASE WHEN regr_sxx(D2, C9) > 0 AND regr_syy(D2, C9) > 0 THEN corr(D2, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D3' AS feature_b, 8 AS ia, 16 AS ib, regr_count(D3, C9) AS n, CASE WHEN regr_sxx(D3, C9) > 0 AND regr_syy(D3, C9) > 0 THEN corr(D3, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D4' AS feature_b, 8 AS ia, 17 AS ib, regr_count(D4, C9) AS n, CASE WHEN regr_sxx(D4, C9) > 0 AND regr_syy(D4, C9) > 0 THEN corr(D4, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D5' AS feature_b, 8 AS ia, 18 AS ib, regr_count(D5, C9) AS n, CASE WHEN regr_sxx(D5, C9) > 0 AND regr_syy(D5, C9) > 0 THEN corr(D5, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D6' AS feature_b, 8 AS ia, 19 AS ib, regr_count(D6, C9) AS n, CASE WHEN regr_sxx(D6, C9) > 0 AND regr_syy(D6, C9) > 0 THEN corr(D6, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D7' AS feature_b, 8 AS ia, 20 AS ib, regr_count(D7, C9) AS n, CASE WHEN regr_sxx(D7, C9) > 0 AND regr_syy(D7, C9) > 0 THEN corr(D7, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D8' AS feature_b, 8 AS ia, 21 AS ib, regr_count(D8, C9) AS n, CASE WHEN regr_sxx(D8, C9) > 0 AND regr_syy(D8, C9) > 0 THEN corr(D8, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D9' AS feature_b, 8 AS ia, 22 AS ib, regr_count(D9, C9) AS n, CASE WHEN regr_sxx(D9, C9) > 0 AND regr_syy(D9, C9) > 0 THEN corr(D9, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D10' AS feature_b, 8 AS ia, 23 AS ib, regr_count(D10, C9) AS n, CASE WHEN regr_sxx(D10, C9) > 0 AND regr_syy(D10, C9) > 0 THEN corr(D10, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D11' AS feature_b, 8 AS ia, 24 AS ib, regr_count(D11, C9) AS n, CASE WHEN regr_sxx(D11, C9) > 0 AND regr_syy(D11, C9) > 0 THEN corr(D11, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D12' AS feature_b, 8 AS ia, 25 AS ib, regr_count(D12, C9) AS n, CASE WHEN regr_sxx(D12, C9) > 0 AND regr_syy(D12, C9) > 0 THEN corr(D12, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D13' AS feature_b, 8 AS ia, 26 AS ib, regr_count(D13, C9) AS n, CASE WHEN regr_sxx(D13, C9) > 0 AND regr_syy(D13, C9) > 0 THEN corr(D13, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D14' AS feature_b, 8 AS ia, 27 AS ib, regr_count(D14, C9) AS n, CASE WHEN regr_sxx(D14, C9) > 0 AND regr_syy(D14, C9) > 0 THEN corr(D14, C9) END AS r FROM t
  UNION ALL SELECT 'C9' AS feature_a, 'D15' AS feature_b, 8 AS ia, 28 AS ib, regr_count(D15, C9) AS n, CASE WHEN regr_sxx(D15, C9) > 0 AND regr_syy(D15, C9) > 0 THEN corr(D15, C9) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'C11' AS feature_b, 9 AS ia, 10 AS ib, regr_count(C11, C10) AS n, CASE WHEN regr_sxx(C11, C10) > 0 AND regr_syy(C11, C10) > 0 THEN corr(C11, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'C12' AS feature_b, 9 AS ia, 11 AS ib, regr_count(C12, C10) AS n, CASE WHEN regr_sxx(C12, C10) > 0 AND regr_syy(C12, C10) > 0 THEN corr(C12, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'C13' AS feature_b, 9 AS ia, 12 AS ib, regr_count(C13, C10) AS n, CASE WHEN regr_sxx(C13, C10) > 0 AND regr_syy(C13, C10) > 0 THEN corr(C13, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'C14' AS feature_b, 9 AS ia, 13 AS ib, regr_count(C14, C10) AS n, CASE WHEN regr_sxx(C14, C10) > 0 AND regr_syy(C14, C10) > 0 THEN corr(C14, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D1' AS feature_b, 9 AS ia, 14 AS ib, regr_count(D1, C10) AS n, CASE WHEN regr_sxx(D1, C10) > 0 AND regr_syy(D1, C10) > 0 THEN corr(D1, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D2' AS feature_b, 9 AS ia, 15 AS ib, regr_count(D2, C10) AS n, CASE WHEN regr_sxx(D2, C10) > 0 AND regr_syy(D2, C10) > 0 THEN corr(D2, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D3' AS feature_b, 9 AS ia, 16 AS ib, regr_count(D3, C10) AS n, CASE WHEN regr_sxx(D3, C10) > 0 AND regr_syy(D3, C10) > 0 THEN corr(D3, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D4' AS feature_b, 9 AS ia, 17 AS ib, regr_count(D4, C10) AS n, CASE WHEN regr_sxx(D4, C10) > 0 AND regr_syy(D4, C10) > 0 THEN corr(D4, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D5' AS feature_b, 9 AS ia, 18 AS ib, regr_count(D5, C10) AS n, CASE WHEN regr_sxx(D5, C10) > 0 AND regr_syy(D5, C10) > 0 THEN corr(D5, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D6' AS feature_b, 9 AS ia, 19 AS ib, regr_count(D6, C10) AS n, CASE WHEN regr_sxx(D6, C10) > 0 AND regr_syy(D6, C10) > 0 THEN corr(D6, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D7' AS feature_b, 9 AS ia, 20 AS ib, regr_count(D7, C10) AS n, CASE WHEN regr_sxx(D7, C10) > 0 AND regr_syy(D7, C10) > 0 THEN corr(D7, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D8' AS feature_b, 9 AS ia, 21 AS ib, regr_count(D8, C10) AS n, CASE WHEN regr_sxx(D8, C10) > 0 AND regr_syy(D8, C10) > 0 THEN corr(D8, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D9' AS feature_b, 9 AS ia, 22 AS ib, regr_count(D9, C10) AS n, CASE WHEN regr_sxx(D9, C10) > 0 AND regr_syy(D9, C10) > 0 THEN corr(D9, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D10' AS feature_b, 9 AS ia, 23 AS ib, regr_count(D10, C10) AS n, CASE WHEN regr_sxx(D10, C10) > 0 AND regr_syy(D10, C10) > 0 THEN corr(D10, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D11' AS feature_b, 9 AS ia, 24 AS ib, regr_count(D11, C10) AS n, CASE WHEN regr_sxx(D11, C10) > 0 AND regr_syy(D11, C10) > 0 THEN corr(D11, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D12' AS feature_b, 9 AS ia, 25 AS ib, regr_count(D12, C10) AS n, CASE WHEN regr_sxx(D12, C10) > 0 AND regr_syy(D12, C10) > 0 THEN corr(D12, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D13' AS feature_b, 9 AS ia, 26 AS ib, regr_count(D13, C10) AS n, CASE WHEN regr_sxx(D13, C10) > 0 AND regr_syy(D13, C10) > 0 THEN corr(D13, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D14' AS feature_b, 9 AS ia, 27 AS ib, regr_count(D14, C10) AS n, CASE WHEN regr_sxx(D14, C10) > 0 AND regr_syy(D14, C10) > 0 THEN corr(D14, C10) END AS r FROM t
  UNION ALL SELECT 'C10' AS feature_a, 'D15' AS feature_b, 9 AS ia, 28 AS ib, regr_count(D15, C10) AS n, CASE WHEN regr_sxx(D15, C10) > 0 AND regr_syy(D15, C10) > 0 THEN corr(D15, C10) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'C12' AS feature_b, 10 AS ia, 11 AS ib, regr_count(C12, C11) AS n, CASE WHEN regr_sxx(C12, C11) > 0 AND regr_syy(C12, C11) > 0 THEN corr(C12, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'C13' AS feature_b, 10 AS ia, 12 AS ib, regr_count(C13, C11) AS n, CASE WHEN regr_sxx(C13, C11) > 0 AND regr_syy(C13, C11) > 0 THEN corr(C13, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'C14' AS feature_b, 10 AS ia, 13 AS ib, regr_count(C14, C11) AS n, CASE WHEN regr_sxx(C14, C11) > 0 AND regr_syy(C14, C11) > 0 THEN corr(C14, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D1' AS feature_b, 10 AS ia, 14 AS ib, regr_count(D1, C11) AS n, CASE WHEN regr_sxx(D1, C11) > 0 AND regr_syy(D1, C11) > 0 THEN corr(D1, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D2' AS feature_b, 10 AS ia, 15 AS ib, regr_count(D2, C11) AS n, CASE WHEN regr_sxx(D2, C11) > 0 AND regr_syy(D2, C11) > 0 THEN corr(D2, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D3' AS feature_b, 10 AS ia, 16 AS ib, regr_count(D3, C11) AS n, CASE WHEN regr_sxx(D3, C11) > 0 AND regr_syy(D3, C11) > 0 THEN corr(D3, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D4' AS feature_b, 10 AS ia, 17 AS ib, regr_count(D4, C11) AS n, CASE WHEN regr_sxx(D4, C11) > 0 AND regr_syy(D4, C11) > 0 THEN corr(D4, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D5' AS feature_b, 10 AS ia, 18 AS ib, regr_count(D5, C11) AS n, CASE WHEN regr_sxx(D5, C11) > 0 AND regr_syy(D5, C11) > 0 THEN corr(D5, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D6' AS feature_b, 10 AS ia, 19 AS ib, regr_count(D6, C11) AS n, CASE WHEN regr_sxx(D6, C11) > 0 AND regr_syy(D6, C11) > 0 THEN corr(D6, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D7' AS feature_b, 10 AS ia, 20 AS ib, regr_count(D7, C11) AS n, CASE WHEN regr_sxx(D7, C11) > 0 AND regr_syy(D7, C11) > 0 THEN corr(D7, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D8' AS feature_b, 10 AS ia, 21 AS ib, regr_count(D8, C11) AS n, CASE WHEN regr_sxx(D8, C11) > 0 AND regr_syy(D8, C11) > 0 THEN corr(D8, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D9' AS feature_b, 10 AS ia, 22 AS ib, regr_count(D9, C11) AS n, CASE WHEN regr_sxx(D9, C11) > 0 AND regr_syy(D9, C11) > 0 THEN corr(D9, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D10' AS feature_b, 10 AS ia, 23 AS ib, regr_count(D10, C11) AS n, CASE WHEN regr_sxx(D10, C11) > 0 AND regr_syy(D10, C11) > 0 THEN corr(D10, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D11' AS feature_b, 10 AS ia, 24 AS ib, regr_count(D11, C11) AS n, CASE WHEN regr_sxx(D11, C11) > 0 AND regr_syy(D11, C11) > 0 THEN corr(D11, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D12' AS feature_b, 10 AS ia, 25 AS ib, regr_count(D12, C11) AS n, CASE WHEN regr_sxx(D12, C11) > 0 AND regr_syy(D12, C11) > 0 THEN corr(D12, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D13' AS feature_b, 10 AS ia, 26 AS ib, regr_count(D13, C11) AS n, CASE WHEN regr_sxx(D13, C11) > 0 AND regr_syy(D13, C11) > 0 THEN corr(D13, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D14' AS feature_b, 10 AS ia, 27 AS ib, regr_count(D14, C11) AS n, CASE WHEN regr_sxx(D14, C11) > 0 AND regr_syy(D14, C11) > 0 THEN corr(D14, C11) END AS r FROM t
  UNION ALL SELECT 'C11' AS feature_a, 'D15' AS feature_b, 10 AS ia, 28 AS ib, regr_count(D15, C11) AS n, CASE WHEN regr_sxx(D15, C11) > 0 AND regr_syy(D15, C11) > 0 THEN corr(D15, C11) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'C13' AS feature_b, 11 AS ia, 12 AS ib, regr_count(C13, C12) AS n, CASE WHEN regr_sxx(C13, C12) > 0 AND regr_syy(C13, C12) > 0 THEN corr(C13, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'C14' AS feature_b, 11 AS ia, 13 AS ib, regr_count(C14, C12) AS n, CASE WHEN regr_sxx(C14, C12) > 0 AND regr_syy(C14, C12) > 0 THEN corr(C14, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D1' AS feature_b, 11 AS ia, 14 AS ib, regr_count(D1, C12) AS n, CASE WHEN regr_sxx(D1, C12) > 0 AND regr_syy(D1, C12) > 0 THEN corr(D1, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D2' AS feature_b, 11 AS ia, 15 AS ib, regr_count(D2, C12) AS n, CASE WHEN regr_sxx(D2, C12) > 0 AND regr_syy(D2, C12) > 0 THEN corr(D2, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D3' AS feature_b, 11 AS ia, 16 AS ib, regr_count(D3, C12) AS n, CASE WHEN regr_sxx(D3, C12) > 0 AND regr_syy(D3, C12) > 0 THEN corr(D3, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D4' AS feature_b, 11 AS ia, 17 AS ib, regr_count(D4, C12) AS n, CASE WHEN regr_sxx(D4, C12) > 0 AND regr_syy(D4, C12) > 0 THEN corr(D4, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D5' AS feature_b, 11 AS ia, 18 AS ib, regr_count(D5, C12) AS n, CASE WHEN regr_sxx(D5, C12) > 0 AND regr_syy(D5, C12) > 0 THEN corr(D5, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D6' AS feature_b, 11 AS ia, 19 AS ib, regr_count(D6, C12) AS n, CASE WHEN regr_sxx(D6, C12) > 0 AND regr_syy(D6, C12) > 0 THEN corr(D6, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D7' AS feature_b, 11 AS ia, 20 AS ib, regr_count(D7, C12) AS n, CASE WHEN regr_sxx(D7, C12) > 0 AND regr_syy(D7, C12) > 0 THEN corr(D7, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D8' AS feature_b, 11 AS ia, 21 AS ib, regr_count(D8, C12) AS n, CASE WHEN regr_sxx(D8, C12) > 0 AND regr_syy(D8, C12) > 0 THEN corr(D8, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D9' AS feature_b, 11 AS ia, 22 AS ib, regr_count(D9, C12) AS n, CASE WHEN regr_sxx(D9, C12) > 0 AND regr_syy(D9, C12) > 0 THEN corr(D9, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D10' AS feature_b, 11 AS ia, 23 AS ib, regr_count(D10, C12) AS n, CASE WHEN regr_sxx(D10, C12) > 0 AND regr_syy(D10, C12) > 0 THEN corr(D10, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D11' AS feature_b, 11 AS ia, 24 AS ib, regr_count(D11, C12) AS n, CASE WHEN regr_sxx(D11, C12) > 0 AND regr_syy(D11, C12) > 0 THEN corr(D11, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D12' AS feature_b, 11 AS ia, 25 AS ib, regr_count(D12, C12) AS n, CASE WHEN regr_sxx(D12, C12) > 0 AND regr_syy(D12, C12) > 0 THEN corr(D12, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D13' AS feature_b, 11 AS ia, 26 AS ib, regr_count(D13, C12) AS n, CASE WHEN regr_sxx(D13, C12) > 0 AND regr_syy(D13, C12) > 0 THEN corr(D13, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D14' AS feature_b, 11 AS ia, 27 AS ib, regr_count(D14, C12) AS n, CASE WHEN regr_sxx(D14, C12) > 0 AND regr_syy(D14, C12) > 0 THEN corr(D14, C12) END AS r FROM t
  UNION ALL SELECT 'C12' AS feature_a, 'D15' AS feature_b, 11 AS ia, 28 AS ib, regr_count(D15, C12) AS n, CASE WHEN regr_sxx(D15, C12) > 0 AND regr_syy(D15, C12) > 0 THEN corr(D15, C12) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'C14' AS feature_b, 12 AS ia, 13 AS ib, regr_count(C14, C13) AS n, CASE WHEN regr_sxx(C14, C13) > 0 AND regr_syy(C14, C13) > 0 THEN corr(C14, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D1' AS feature_b, 12 AS ia, 14 AS ib, regr_count(D1, C13) AS n, CASE WHEN regr_sxx(D1, C13) > 0 AND regr_syy(D1, C13) > 0 THEN corr(D1, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D2' AS feature_b, 12 AS ia, 15 AS ib, regr_count(D2, C13) AS n, CASE WHEN regr_sxx(D2, C13) > 0 AND regr_syy(D2, C13) > 0 THEN corr(D2, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D3' AS feature_b, 12 AS ia, 16 AS ib, regr_count(D3, C13) AS n, CASE WHEN regr_sxx(D3, C13) > 0 AND regr_syy(D3, C13) > 0 THEN corr(D3, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D4' AS feature_b, 12 AS ia, 17 AS ib, regr_count(D4, C13) AS n, CASE WHEN regr_sxx(D4, C13) > 0 AND regr_syy(D4, C13) > 0 THEN corr(D4, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D5' AS feature_b, 12 AS ia, 18 AS ib, regr_count(D5, C13) AS n, CASE WHEN regr_sxx(D5, C13) > 0 AND regr_syy(D5, C13) > 0 THEN corr(D5, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D6' AS feature_b, 12 AS ia, 19 AS ib, regr_count(D6, C13) AS n, CASE WHEN regr_sxx(D6, C13) > 0 AND regr_syy(D6, C13) > 0 THEN corr(D6, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D7' AS feature_b, 12 AS ia, 20 AS ib, regr_count(D7, C13) AS n, CASE WHEN regr_sxx(D7, C13) > 0 AND regr_syy(D7, C13) > 0 THEN corr(D7, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D8' AS feature_b, 12 AS ia, 21 AS ib, regr_count(D8, C13) AS n, CASE WHEN regr_sxx(D8, C13) > 0 AND regr_syy(D8, C13) > 0 THEN corr(D8, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D9' AS feature_b, 12 AS ia, 22 AS ib, regr_count(D9, C13) AS n, CASE WHEN regr_sxx(D9, C13) > 0 AND regr_syy(D9, C13) > 0 THEN corr(D9, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D10' AS feature_b, 12 AS ia, 23 AS ib, regr_count(D10, C13) AS n, CASE WHEN regr_sxx(D10, C13) > 0 AND regr_syy(D10, C13) > 0 THEN corr(D10, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D11' AS feature_b, 12 AS ia, 24 AS ib, regr_count(D11, C13) AS n, CASE WHEN regr_sxx(D11, C13) > 0 AND regr_syy(D11, C13) > 0 THEN corr(D11, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D12' AS feature_b, 12 AS ia, 25 AS ib, regr_count(D12, C13) AS n, CASE WHEN regr_sxx(D12, C13) > 0 AND regr_syy(D12, C13) > 0 THEN corr(D12, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D13' AS feature_b, 12 AS ia, 26 AS ib, regr_count(D13, C13) AS n, CASE WHEN regr_sxx(D13, C13) > 0 AND regr_syy(D13, C13) > 0 THEN corr(D13, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D14' AS feature_b, 12 AS ia, 27 AS ib, regr_count(D14, C13) AS n, CASE WHEN regr_sxx(D14, C13) > 0 AND regr_syy(D14, C13) > 0 THEN corr(D14, C13) END AS r FROM t
  UNION ALL SELECT 'C13' AS feature_a, 'D15' AS feature_b, 12 AS ia, 28 AS ib, regr_count(D15, C13) AS n, CASE WHEN regr_sxx(D15, C13) > 0 AND regr_syy(D15, C13) > 0 THEN corr(D15, C13) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D1' AS feature_b, 13 AS ia, 14 AS ib, regr_count(D1, C14) AS n, CASE WHEN regr_sxx(D1, C14) > 0 AND regr_syy(D1, C14) > 0 THEN corr(D1, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D2' AS feature_b, 13 AS ia, 15 AS ib, regr_count(D2, C14) AS n, CASE WHEN regr_sxx(D2, C14) > 0 AND regr_syy(D2, C14) > 0 THEN corr(D2, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D3' AS feature_b, 13 AS ia, 16 AS ib, regr_count(D3, C14) AS n, CASE WHEN regr_sxx(D3, C14) > 0 AND regr_syy(D3, C14) > 0 THEN corr(D3, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D4' AS feature_b, 13 AS ia, 17 AS ib, regr_count(D4, C14) AS n, CASE WHEN regr_sxx(D4, C14) > 0 AND regr_syy(D4, C14) > 0 THEN corr(D4, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D5' AS feature_b, 13 AS ia, 18 AS ib, regr_count(D5, C14) AS n, CASE WHEN regr_sxx(D5, C14) > 0 AND regr_syy(D5, C14) > 0 THEN corr(D5, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D6' AS feature_b, 13 AS ia, 19 AS ib, regr_count(D6, C14) AS n, CASE WHEN regr_sxx(D6, C14) > 0 AND regr_syy(D6, C14) > 0 THEN corr(D6, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D7' AS feature_b, 13 AS ia, 20 AS ib, regr_count(D7, C14) AS n, CASE WHEN regr_sxx(D7, C14) > 0 AND regr_syy(D7, C14) > 0 THEN corr(D7, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D8' AS feature_b, 13 AS ia, 21 AS ib, regr_count(D8, C14) AS n, CASE WHEN regr_sxx(D8, C14) > 0 AND regr_syy(D8, C14) > 0 THEN corr(D8, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D9' AS feature_b, 13 AS ia, 22 AS ib, regr_count(D9, C14) AS n, CASE WHEN regr_sxx(D9, C14) > 0 AND regr_syy(D9, C14) > 0 THEN corr(D9, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D10' AS feature_b, 13 AS ia, 23 AS ib, regr_count(D10, C14) AS n, CASE WHEN regr_sxx(D10, C14) > 0 AND regr_syy(D10, C14) > 0 THEN corr(D10, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D11' AS feature_b, 13 AS ia, 24 AS ib, regr_count(D11, C14) AS n, CASE WHEN regr_sxx(D11, C14) > 0 AND regr_syy(D11, C14) > 0 THEN corr(D11, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D12' AS feature_b, 13 AS ia, 25 AS ib, regr_count(D12, C14) AS n, CASE WHEN regr_sxx(D12, C14) > 0 AND regr_syy(D12, C14) > 0 THEN corr(D12, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D13' AS feature_b, 13 AS ia, 26 AS ib, regr_count(D13, C14) AS n, CASE WHEN regr_sxx(D13, C14) > 0 AND regr_syy(D13, C14) > 0 THEN corr(D13, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D14' AS feature_b, 13 AS ia, 27 AS ib, regr_count(D14, C14) AS n, CASE WHEN regr_sxx(D14, C14) > 0 AND regr_syy(D14, C14) > 0 THEN corr(D14, C14) END AS r FROM t
  UNION ALL SELECT 'C14' AS feature_a, 'D15' AS feature_b, 13 AS ia, 28 AS ib, regr_count(D15, C14) AS n, CASE WHEN regr_sxx(D15, C14) > 0 AND regr_syy(D15, C14) > 0 THEN corr(D15, C14) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D2' AS feature_b, 14 AS ia, 15 AS ib, regr_count(D2, D1) AS n, CASE WHEN regr_sxx(D2, D1) > 0 AND regr_syy(D2, D1) > 0 THEN corr(D2, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D3' AS feature_b, 14 AS ia, 16 AS ib, regr_count(D3, D1) AS n, CASE WHEN regr_sxx(D3, D1) > 0 AND regr_syy(D3, D1) > 0 THEN corr(D3, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D4' AS feature_b, 14 AS ia, 17 AS ib, regr_count(D4, D1) AS n, CASE WHEN regr_sxx(D4, D1) > 0 AND regr_syy(D4, D1) > 0 THEN corr(D4, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D5' AS feature_b, 14 AS ia, 18 AS ib, regr_count(D5, D1) AS n, CASE WHEN regr_sxx(D5, D1) > 0 AND regr_syy(D5, D1) > 0 THEN corr(D5, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D6' AS feature_b, 14 AS ia, 19 AS ib, regr_count(D6, D1) AS n, CASE WHEN regr_sxx(D6, D1) > 0 AND regr_syy(D6, D1) > 0 THEN corr(D6, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D7' AS feature_b, 14 AS ia, 20 AS ib, regr_count(D7, D1) AS n, CASE WHEN regr_sxx(D7, D1) > 0 AND regr_syy(D7, D1) > 0 THEN corr(D7, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D8' AS feature_b, 14 AS ia, 21 AS ib, regr_count(D8, D1) AS n, CASE WHEN regr_sxx(D8, D1) > 0 AND regr_syy(D8, D1) > 0 THEN corr(D8, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D9' AS feature_b, 14 AS ia, 22 AS ib, regr_count(D9, D1) AS n, CASE WHEN regr_sxx(D9, D1) > 0 AND regr_syy(D9, D1) > 0 THEN corr(D9, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D10' AS feature_b, 14 AS ia, 23 AS ib, regr_count(D10, D1) AS n, CASE WHEN regr_sxx(D10, D1) > 0 AND regr_syy(D10, D1) > 0 THEN corr(D10, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D11' AS feature_b, 14 AS ia, 24 AS ib, regr_count(D11, D1) AS n, CASE WHEN regr_sxx(D11, D1) > 0 AND regr_syy(D11, D1) > 0 THEN corr(D11, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D12' AS feature_b, 14 AS ia, 25 AS ib, regr_count(D12, D1) AS n, CASE WHEN regr_sxx(D12, D1) > 0 AND regr_syy(D12, D1) > 0 THEN corr(D12, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D13' AS feature_b, 14 AS ia, 26 AS ib, regr_count(D13, D1) AS n, CASE WHEN regr_sxx(D13, D1) > 0 AND regr_syy(D13, D1) > 0 THEN corr(D13, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D14' AS feature_b, 14 AS ia, 27 AS ib, regr_count(D14, D1) AS n, CASE WHEN regr_sxx(D14, D1) > 0 AND regr_syy(D14, D1) > 0 THEN corr(D14, D1) END AS r FROM t
  UNION ALL SELECT 'D1' AS feature_a, 'D15' AS feature_b, 14 AS ia, 28 AS ib, regr_count(D15, D1) AS n, CASE WHEN regr_sxx(D15, D1) > 0 AND regr_syy(D15, D1) > 0 THEN corr(D15, D1) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D3' AS feature_b, 15 AS ia, 16 AS ib, regr_count(D3, D2) AS n, CASE WHEN regr_sxx(D3, D2) > 0 AND regr_syy(D3, D2) > 0 THEN corr(D3, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D4' AS feature_b, 15 AS ia, 17 AS ib, regr_count(D4, D2) AS n, CASE WHEN regr_sxx(D4, D2) > 0 AND regr_syy(D4, D2) > 0 THEN corr(D4, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D5' AS feature_b, 15 AS ia, 18 AS ib, regr_count(D5, D2) AS n, CASE WHEN regr_sxx(D5, D2) > 0 AND regr_syy(D5, D2) > 0 THEN corr(D5, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D6' AS feature_b, 15 AS ia, 19 AS ib, regr_count(D6, D2) AS n, CASE WHEN regr_sxx(D6, D2) > 0 AND regr_syy(D6, D2) > 0 THEN corr(D6, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D7' AS feature_b, 15 AS ia, 20 AS ib, regr_count(D7, D2) AS n, CASE WHEN regr_sxx(D7, D2) > 0 AND regr_syy(D7, D2) > 0 THEN corr(D7, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D8' AS feature_b, 15 AS ia, 21 AS ib, regr_count(D8, D2) AS n, CASE WHEN regr_sxx(D8, D2) > 0 AND regr_syy(D8, D2) > 0 THEN corr(D8, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D9' AS feature_b, 15 AS ia, 22 AS ib, regr_count(D9, D2) AS n, CASE WHEN regr_sxx(D9, D2) > 0 AND regr_syy(D9, D2) > 0 THEN corr(D9, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D10' AS feature_b, 15 AS ia, 23 AS ib, regr_count(D10, D2) AS n, CASE WHEN regr_sxx(D10, D2) > 0 AND regr_syy(D10, D2) > 0 THEN corr(D10, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D11' AS feature_b, 15 AS ia, 24 AS ib, regr_count(D11, D2) AS n, CASE WHEN regr_sxx(D11, D2) > 0 AND regr_syy(D11, D2) > 0 THEN corr(D11, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D12' AS feature_b, 15 AS ia, 25 AS ib, regr_count(D12, D2) AS n, CASE WHEN regr_sxx(D12, D2) > 0 AND regr_syy(D12, D2) > 0 THEN corr(D12, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D13' AS feature_b, 15 AS ia, 26 AS ib, regr_count(D13, D2) AS n, CASE WHEN regr_sxx(D13, D2) > 0 AND regr_syy(D13, D2) > 0 THEN corr(D13, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D14' AS feature_b, 15 AS ia, 27 AS ib, regr_count(D14, D2) AS n, CASE WHEN regr_sxx(D14, D2) > 0 AND regr_syy(D14, D2) > 0 THEN corr(D14, D2) END AS r FROM t
  UNION ALL SELECT 'D2' AS feature_a, 'D15' AS feature_b, 15 AS ia, 28 AS ib, regr_count(D15, D2) AS n, CASE WHEN regr_sxx(D15, D2) > 0 AND regr_syy(D15, D2) > 0 THEN corr(D15, D2) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D4' AS feature_b, 16 AS ia, 17 AS ib, regr_count(D4, D3) AS n, CASE WHEN regr_sxx(D4, D3) > 0 AND regr_syy(D4, D3) > 0 THEN corr(D4, D3) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D5' AS feature_b, 16 AS ia, 18 AS ib, regr_count(D5, D3) AS n, CASE WHEN regr_sxx(D5, D3) > 0 AND regr_syy(D5, D3) > 0 THEN corr(D5, D3) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D6' AS feature_b, 16 AS ia, 19 AS ib, regr_count(D6, D3) AS n, CASE WHEN regr_sxx(D6, D3) > 0 AND regr_syy(D6, D3) > 0 THEN corr(D6, D3) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D7' AS feature_b, 16 AS ia, 20 AS ib, regr_count(D7, D3) AS n, CASE WHEN regr_sxx(D7, D3) > 0 AND regr_syy(D7, D3) > 0 THEN corr(D7, D3) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D8' AS feature_b, 16 AS ia, 21 AS ib, regr_count(D8, D3) AS n, CASE WHEN regr_sxx(D8, D3) > 0 AND regr_syy(D8, D3) > 0 THEN corr(D8, D3) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D9' AS feature_b, 16 AS ia, 22 AS ib, regr_count(D9, D3) AS n, CASE WHEN regr_sxx(D9, D3) > 0 AND regr_syy(D9, D3) > 0 THEN corr(D9, D3) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D10' AS feature_b, 16 AS ia, 23 AS ib, regr_count(D10, D3) AS n, CASE WHEN regr_sxx(D10, D3) > 0 AND regr_syy(D10, D3) > 0 THEN corr(D10, D3) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D11' AS feature_b, 16 AS ia, 24 AS ib, regr_count(D11, D3) AS n, CASE WHEN regr_sxx(D11, D3) > 0 AND regr_syy(D11, D3) > 0 THEN corr(D11, D3) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D12' AS feature_b, 16 AS ia, 25 AS ib, regr_count(D12, D3) AS n, CASE WHEN regr_sxx(D12, D3) > 0 AND regr_syy(D12, D3) > 0 THEN corr(D12, D3) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D13' AS feature_b, 16 AS ia, 26 AS ib, regr_count(D13, D3) AS n, CASE WHEN regr_sxx(D13, D3) > 0 AND regr_syy(D13, D3) > 0 THEN corr(D13, D3) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D14' AS feature_b, 16 AS ia, 27 AS ib, regr_count(D14, D3) AS n, CASE WHEN regr_sxx(D14, D3) > 0 AND regr_syy(D14, D3) > 0 THEN corr(D14, D3) END AS r FROM t
  UNION ALL SELECT 'D3' AS feature_a, 'D15' AS feature_b, 16 AS ia, 28 AS ib, regr_count(D15, D3) AS n, CASE WHEN regr_sxx(D15, D3) > 0 AND regr_syy(D15, D3) > 0 THEN corr(D15, D3) END AS r FROM t
  UNION ALL SELECT 'D4' AS feature_a, 'D5' AS feature_b, 17 AS ia, 18 AS ib, regr_count(D5, D4) AS n, CASE WHEN regr_sxx(D5, D4) > 0 AND regr_syy(D5, D4) > 0 THEN corr(D5, D4) END AS r FROM t
  UNION ALL SELECT 'D4' AS feature_a, 'D6' AS feature_b, 17 AS ia, 19 AS ib, regr_count(D6, D4) AS n, CASE WHEN regr_sxx(D6, D4) > 0 AND regr_syy(D6, D4) > 0 THEN corr(D6, D4) END AS r FROM t
  UNION ALL SELECT 'D4' AS feature_a, 'D7' AS feature_b, 17 AS ia, 20 AS ib, regr_count(D7, D4) AS n, CASE WHEN regr_sxx(D7, D4) > 0 AND regr_syy(D7, D4) > 0 THEN corr(D7, D4) END AS r FROM t
  UNION ALL SELECT 'D4' AS feature_a, 'D8' AS feature_b, 17 AS ia, 21 AS ib, regr_count(D8, D4) AS n, CASE WHEN regr_sxx(D8, D4) > 0 AND regr_syy(D8, D4) > 0 THEN corr(D8, D4) END AS r FROM t
  UNION ALL SELECT 'D4' AS feature_a, 'D9' AS feature_b, 17 AS ia, 22 AS ib, regr_count(D9, D4) AS n, CASE WHEN regr_sxx(D9, D4) > 0 AND regr_syy(D9, D4) > 0 THEN corr(D9, D4) END AS r FROM t
  UNION ALL SELECT 'D4' AS feature_a, 'D10' AS feature_b, 17 AS ia, 23 AS ib, regr_count(D10, D4) AS n, CASE WHEN regr_sxx(D10, D4) > 0 AND regr_syy(D10, D4) > 0 THEN corr(D10, D4) END AS r FROM t
  UNION ALL SELECT 'D4' AS feature_a, 'D11' AS feature_b, 17 AS ia, 24 AS ib, regr_count(D11, D4) AS n, CASE WHEN regr_sxx(D11, D4) > 0 AND regr_syy(D11, D4) > 0 THEN corr(D11, D4) END AS r FROM t
  UNION ALL SELECT 'D4' AS feature_a, 'D12' AS feature_b, 17 AS ia, 25 AS ib, regr_count(D12, D4) AS n, CASE WHEN regr_sxx(D12, D4) > 0 AND regr_syy(D12, D4) > 0 THEN corr(D12, D4) END AS r FROM t
  UNION ALL SELECT 'D4' AS feature_a, 'D13' AS feature_b, 17 AS ia, 26 AS ib, regr_count(D13, D4) AS n, CASE WHEN regr_sxx(D13, D4) > 0 AND regr_syy(D13, D4) > 0 THEN corr(D13, D4) END AS r FROM t
  UNION ALL SELECT 'D4' AS feature_a, 'D14' AS feature_b, 17 AS ia, 27 AS ib, regr_count(D14, D4) AS n, CASE WHEN regr_sxx(D14, D4) > 0 AND regr_syy(D14, D4) > 0 THEN corr(D14, D4) END AS r FROM t
  UNION ALL SELECT 'D4' AS feature_a, 'D15' AS feature_b, 17 AS ia, 28 AS ib, regr_count(D15, D4) AS n, CASE WHEN regr_sxx(D15, D4) > 0 AND regr_syy(D15, D4) > 0 THEN corr(D15, D4) END AS r FROM t
  UNION ALL SELECT 'D5' AS feature_a, 'D6' AS feature_b, 18 AS ia, 19 AS ib, regr_count(D6, D5) AS n, CASE WHEN regr_sxx(D6, D5) > 0 AND regr_syy(D6, D5) > 0 THEN corr(D6, D5) END AS r FROM t
  UNION ALL SELECT 'D5' AS feature_a, 'D7' AS feature_b, 18 AS ia, 20 AS ib, regr_count(D7, D5) AS n, CASE WHEN regr_sxx(D7, D5) > 0 AND regr_syy(D7, D5) > 0 THEN corr(D7, D5) END AS r FROM t
  UNION ALL SELECT 'D5' AS feature_a, 'D8' AS feature_b, 18 AS ia, 21 AS ib, regr_count(D8, D5) AS n, CASE WHEN regr_sxx(D8, D5) > 0 AND regr_syy(D8, D5) > 0 THEN corr(D8, D5) END AS r FROM t
  UNION ALL SELECT 'D5' AS feature_a, 'D9' AS feature_b, 18 AS ia, 22 AS ib, regr_count(D9, D5) AS n, CASE WHEN regr_sxx(D9, D5) > 0 AND regr_syy(D9, D5) > 0 THEN corr(D9, D5) END AS r FROM t
  UNION ALL SELECT 'D5' AS feature_a, 'D10' AS feature_b, 18 AS ia, 23 AS ib, regr_count(D10, D5) AS n, CASE WHEN regr_sxx(D10, D5) > 0 AND regr_syy(D10, D5) > 0 THEN corr(D10, D5) END AS r FROM t
  UNION ALL SELECT 'D5' AS feature_a, 'D11' AS feature_b, 18 AS ia, 24 AS ib, regr_count(D11, D5) AS n, CASE WHEN regr_sxx(D11, D5) > 0 AND regr_syy(D11, D5) > 0 THEN corr(D11, D5) END AS r FROM t
  UNION ALL SELECT 'D5' AS feature_a, 'D12' AS feature_b, 18 AS ia, 25 AS ib, regr_count(D12, D5) AS n, CASE WHEN regr_sxx(D12, D5) > 0 AND regr_syy(D12, D5) > 0 THEN corr(D12, D5) END AS r FROM t
  UNION ALL SELECT 'D5' AS feature_a, 'D13' AS feature_b, 18 AS ia, 26 AS ib, regr_count(D13, D5) AS n, CASE WHEN regr_sxx(D13, D5) > 0 AND regr_syy(D13, D5) > 0 THEN corr(D13, D5) END AS r FROM t
  UNION ALL SELECT 'D5' AS feature_a, 'D14' AS feature_b, 18 AS ia, 27 AS ib, regr_count(D14, D5) AS n, CASE WHEN regr_sxx(D14, D5) > 0 AND regr_syy(D14, D5) > 0 THEN corr(D14, D5) END AS r FROM t
  UNION ALL SELECT 'D5' AS feature_a, 'D15' AS feature_b, 18 AS ia, 28 AS ib, regr_count(D15, D5) AS n, CASE WHEN regr_sxx(D15, D5) > 0 AND regr_syy(D15, D5) > 0 THEN corr(D15, D5) END AS r FROM t
  UNION ALL SELECT 'D6' AS feature_a, 'D7' AS feature_b, 19 AS ia, 20 AS ib, regr_count(D7, D6) AS n, CASE WHEN regr_sxx(D7, D6) > 0 AND regr_syy(D7, D6) > 0 THEN corr(D7, D6) END AS r FROM t
  UNION ALL SELECT 'D6' AS feature_a, 'D8' AS feature_b, 19 AS ia, 21 AS ib, regr_count(D8, D6) AS n, CASE WHEN regr_sxx(D8, D6) > 0 AND regr_syy(D8, D6) > 0 THEN corr(D8, D6) END AS r FROM t
  UNION ALL SELECT 'D6' AS feature_a, 'D9' AS feature_b, 19 AS ia, 22 AS ib, regr_count(D9, D6) AS n, CASE WHEN regr_sxx(D9, D6) > 0 AND regr_syy(D9, D6) > 0 THEN corr(D9, D6) END AS r FROM t
  UNION ALL SELECT 'D6' AS feature_a, 'D10' AS feature_b, 19 AS ia, 23 AS ib, regr_count(D10, D6) AS n, CASE WHEN regr_sxx(D10, D6) > 0 AND regr_syy(D10, D6) > 0 THEN corr(D10, D6) END AS r FROM t
  UNION ALL SELECT 'D6' AS feature_a, 'D11' AS feature_b, 19 AS ia, 24 AS ib, regr_count(D11, D6) AS n, CASE WHEN regr_sxx(D11, D6) > 0 AND regr_syy(D11, D6) > 0 THEN corr(D11, D6) END AS r FROM t
  UNION ALL SELECT 'D6' AS feature_a, 'D12' AS feature_b, 19 AS ia, 25 AS ib, regr_count(D12, D6) AS n, CASE WHEN regr_sxx(D12, D6) > 0 AND regr_syy(D12, D6) > 0 THEN corr(D12, D6) END AS r FROM t
  UNION ALL SELECT 'D6' AS feature_a, 'D13' AS feature_b, 19 AS ia, 26 AS ib, regr_count(D13, D6) AS n, CASE WHEN regr_sxx(D13, D6) > 0 AND regr_syy(D13, D6) > 0 THEN corr(D13, D6) END AS r FROM t
  UNION ALL SELECT 'D6' AS feature_a, 'D14' AS feature_b, 19 AS ia, 27 AS ib, regr_count(D14, D6) AS n, CASE WHEN regr_sxx(D14, D6) > 0 AND regr_syy(D14, D6) > 0 THEN corr(D14, D6) END AS r FROM t
  UNION ALL SELECT 'D6' AS feature_a, 'D15' AS feature_b, 19 AS ia, 28 AS ib, regr_count(D15, D6) AS n, CASE WHEN regr_sxx(D15, D6) > 0 AND regr_syy(D15, D6) > 0 THEN corr(D15, D6) END AS r FROM t
  UNION ALL SELECT 'D7' AS feature_a, 'D8' AS feature_b, 20 AS ia, 21 AS ib, regr_count(D8, D7) AS n, CASE WHEN regr_sxx(D8, D7) > 0 AND regr_syy(D8, D7) > 0 THEN corr(D8, D7) END AS r FROM t
  UNION ALL SELECT 'D7' AS feature_a, 'D9' AS feature_b, 20 AS ia, 22 AS ib, regr_count(D9, D7) AS n, CASE WHEN regr_sxx(D9, D7) > 0 AND regr_syy(D9, D7) > 0 THEN corr(D9, D7) END AS r FROM t
  UNION ALL SELECT 'D7' AS feature_a, 'D10' AS feature_b, 20 AS ia, 23 AS ib, regr_count(D10, D7) AS n, CASE WHEN regr_sxx(D10, D7) > 0 AND regr_syy(D10, D7) > 0 THEN corr(D10, D7) END AS r FROM t
  UNION ALL SELECT 'D7' AS feature_a, 'D11' AS feature_b, 20 AS ia, 24 AS ib, regr_count(D11, D7) AS n, CASE WHEN regr_sxx(D11, D7) > 0 AND regr_syy(D11, D7) > 0 THEN corr(D11, D7) END AS r FROM t
  UNION ALL SELECT 'D7' AS feature_a, 'D12' AS feature_b, 20 AS ia, 25 AS ib, regr_count(D12, D7) AS n, CASE WHEN regr_sxx(D12, D7) > 0 AND regr_syy(D12, D7) > 0 THEN corr(D12, D7) END AS r FROM t
  UNION ALL SELECT 'D7' AS feature_a, 'D13' AS feature_b, 20 AS ia, 26 AS ib, regr_count(D13, D7) AS n, CASE WHEN regr_sxx(D13, D7) > 0 AND regr_syy(D13, D7) > 0 THEN corr(D13, D7) END AS r FROM t
  UNION ALL SELECT 'D7' AS feature_a, 'D14' AS feature_b, 20 AS ia, 27 AS ib, regr_count(D14, D7) AS n, CASE WHEN regr_sxx(D14, D7) > 0 AND regr_syy(D14, D7) > 0 THEN corr(D14, D7) END AS r FROM t
  UNION ALL SELECT 'D7' AS feature_a, 'D15' AS feature_b, 20 AS ia, 28 AS ib, regr_count(D15, D7) AS n, CASE WHEN regr_sxx(D15, D7) > 0 AND regr_syy(D15, D7) > 0 THEN corr(D15, D7) END AS r FROM t
  UNION ALL SELECT 'D8' AS feature_a, 'D9' AS feature_b, 21 AS ia, 22 AS ib, regr_count(D9, D8) AS n, CASE WHEN regr_sxx(D9, D8) > 0 AND regr_syy(D9, D8) > 0 THEN corr(D9, D8) END AS r FROM t
  UNION ALL SELECT 'D8' AS feature_a, 'D10' AS feature_b, 21 AS ia, 23 AS ib, regr_count(D10, D8) AS n, CASE WHEN regr_sxx(D10, D8) > 0 AND regr_syy(D10, D8) > 0 THEN corr(D10, D8) END AS r FROM t
  UNION ALL SELECT 'D8' AS feature_a, 'D11' AS feature_b, 21 AS ia, 24 AS ib, regr_count(D11, D8) AS n, CASE WHEN regr_sxx(D11, D8) > 0 AND regr_syy(D11, D8) > 0 THEN corr(D11, D8) END AS r FROM t
  UNION ALL SELECT 'D8' AS feature_a, 'D12' AS feature_b, 21 AS ia, 25 AS ib, regr_count(D12, D8) AS n, CASE WHEN regr_sxx(D12, D8) > 0 AND regr_syy(D12, D8) > 0 THEN corr(D12, D8) END AS r FROM t
  UNION ALL SELECT 'D8' AS feature_a, 'D13' AS feature_b, 21 AS ia, 26 AS ib, regr_count(D13, D8) AS n, CASE WHEN regr_sxx(D13, D8) > 0 AND regr_syy(D13, D8) > 0 THEN corr(D13, D8) END AS r FROM t
  UNION ALL SELECT 'D8' AS feature_a, 'D14' AS feature_b, 21 AS ia, 27 AS ib, regr_count(D14, D8) AS n, CASE WHEN regr_sxx(D14, D8) > 0 AND regr_syy(D14, D8) > 0 THEN corr(D14, D8) END AS r FROM t
  UNION ALL SELECT 'D8' AS feature_a, 'D15' AS feature_b, 21 AS ia, 28 AS ib, regr_count(D15, D8) AS n, CASE WHEN regr_sxx(D15, D8) > 0 AND regr_syy(D15, D8) > 0 THEN corr(D15, D8) END AS r FROM t
  UNION ALL SELECT 'D9' AS feature_a, 'D10' AS feature_b, 22 AS ia, 23 AS ib, regr_count(D10, D9) AS n, CASE WHEN regr_sxx(D10, D9) > 0 AND regr_syy(D10, D9) > 0 THEN corr(D10, D9) END AS r FROM t
  UNION ALL SELECT 'D9' AS feature_a, 'D11' AS feature_b, 22 AS ia, 24 AS ib, regr_count(D11, D9) AS n, CASE WHEN regr_sxx(D11, D9) > 0 AND regr_syy(D11, D9) > 0 THEN corr(D11, D9) END AS r FROM t
  UNION ALL SELECT 'D9' AS feature_a, 'D12' AS feature_b, 22 AS ia, 25 AS ib, regr_count(D12, D9) AS n, CASE WHEN regr_sxx(D12, D9) > 0 AND regr_syy(D12, D9) > 0 THEN corr(D12, D9) END AS r FROM t
  UNION ALL SELECT 'D9' AS feature_a, 'D13' AS feature_b, 22 AS ia, 26 AS ib, regr_count(D13, D9) AS n, CASE WHEN regr_sxx(D13, D9) > 0 AND regr_syy(D13, D9) > 0 THEN corr(D13, D9) END AS r FROM t
  UNION ALL SELECT 'D9' AS feature_a, 'D14' AS feature_b, 22 AS ia, 27 AS ib, regr_count(D14, D9) AS n, CASE WHEN regr_sxx(D14, D9) > 0 AND regr_syy(D14, D9) > 0 THEN corr(D14, D9) END AS r FROM t
  UNION ALL SELECT 'D9' AS feature_a, 'D15' AS feature_b, 22 AS ia, 28 AS ib, regr_count(D15, D9) AS n, CASE WHEN regr_sxx(D15, D9) > 0 AND regr_syy(D15, D9) > 0 THEN corr(D15, D9) END AS r FROM t
  UNION ALL SELECT 'D10' AS feature_a, 'D11' AS feature_b, 23 AS ia, 24 AS ib, regr_count(D11, D10) AS n, CASE WHEN regr_sxx(D11, D10) > 0 AND regr_syy(D11, D10) > 0 THEN corr(D11, D10) END AS r FROM t
  UNION ALL SELECT 'D10' AS feature_a, 'D12' AS feature_b, 23 AS ia, 25 AS ib, regr_count(D12, D10) AS n, CASE WHEN regr_sxx(D12, D10) > 0 AND regr_syy(D12, D10) > 0 THEN corr(D12, D10) END AS r FROM t
  UNION ALL SELECT 'D10' AS feature_a, 'D13' AS feature_b, 23 AS ia, 26 AS ib, regr_count(D13, D10) AS n, CASE WHEN regr_sxx(D13, D10) > 0 AND regr_syy(D13, D10) > 0 THEN corr(D13, D10) END AS r FROM t
  UNION ALL SELECT 'D10' AS feature_a, 'D14' AS feature_b, 23 AS ia, 27 AS ib, regr_count(D14, D10) AS n, CASE WHEN regr_sxx(D14, D10) > 0 AND regr_syy(D14, D10) > 0 THEN corr(D14, D10) END AS r FROM t
  UNION ALL SELECT 'D10' AS feature_a, 'D15' AS feature_b, 23 AS ia, 28 AS ib, regr_count(D15, D10) AS n, CASE WHEN regr_sxx(D15, D10) > 0 AND regr_syy(D15, D10) > 0 THEN corr(D15, D10) END AS r FROM t
  UNION ALL SELECT 'D11' AS feature_a, 'D12' AS feature_b, 24 AS ia, 25 AS ib, regr_count(D12, D11) AS n, CASE WHEN regr_sxx(D12, D11) > 0 AND regr_syy(D12, D11) > 0 THEN corr(D12, D11) END AS r FROM t
  UNION ALL SELECT 'D11' AS feature_a, 'D13' AS feature_b, 24 AS ia, 26 AS ib, regr_count(D13, D11) AS n, CASE WHEN regr_sxx(D13, D11) > 0 AND regr_syy(D13, D11) > 0 THEN corr(D13, D11) END AS r FROM t
  UNION ALL SELECT 'D11' AS feature_a, 'D14' AS feature_b, 24 AS ia, 27 AS ib, regr_count(D14, D11) AS n, CASE WHEN regr_sxx(D14, D11) > 0 AND regr_syy(D14, D11) > 0 THEN corr(D14, D11) END AS r FROM t
  UNION ALL SELECT 'D11' AS feature_a, 'D15' AS feature_b, 24 AS ia, 28 AS ib, regr_count(D15, D11) AS n, CASE WHEN regr_sxx(D15, D11) > 0 AND regr_syy(D15, D11) > 0 THEN corr(D15, D11) END AS r FROM t
  UNION ALL SELECT 'D12' AS feature_a, 'D13' AS feature_b, 25 AS ia, 26 AS ib, regr_count(D13, D12) AS n, CASE WHEN regr_sxx(D13, D12) > 0 AND regr_syy(D13, D12) > 0 THEN corr(D13, D12) END AS r FROM t
  UNION ALL SELECT 'D12' AS feature_a, 'D14' AS feature_b, 25 AS ia, 27 AS ib, regr_count(D14, D12) AS n, CASE WHEN regr_sxx(D14, D12) > 0 AND regr_syy(D14, D12) > 0 THEN corr(D14, D12) END AS r FROM t
  UNION ALL SELECT 'D12' AS feature_a, 'D15' AS feature_b, 25 AS ia, 28 AS ib, regr_count(D15, D12) AS n, CASE WHEN regr_sxx(D15, D12) > 0 AND regr_syy(D15, D12) > 0 THEN corr(D15, D12) END AS r FROM t
  UNION ALL SELECT 'D13' AS feature_a, 'D14' AS feature_b, 26 AS ia, 27 AS ib, regr_count(D14, D13) AS n, CASE WHEN regr_sxx(D14, D13) > 0 AND regr_syy(D14, D13) > 0 THEN corr(D14, D13) END AS r FROM t
  UNION ALL SELECT 'D13' AS feature_a, 'D15' AS feature_b, 26 AS ia, 28 AS ib, regr_count(D15, D13) AS n, CASE WHEN regr_sxx(D15, D13) > 0 AND regr_syy(D15, D13) > 0 THEN corr(D15, D13) END AS r FROM t
  UNION ALL SELECT 'D14' AS feature_a, 'D15' AS feature_b, 27 AS ia, 28 AS ib, regr_count(D15, D14) AS n, CASE WHEN regr_sxx(D15, D14) > 0 AND regr_syy(D15, D14) > 0 THEN corr(D15, D14) END AS r FROM t),
o AS (SELECT * FROM (VALUES ('C1', 0), ('C2', 1), ('C3', 2), ('C4', 3), ('C5', 4), ('C6', 5), ('C7', 6), ('C8', 7), ('C9', 8), ('C10', 9), ('C11', 10), ('C12', 11), ('C13', 12), ('C14', 13), ('D1', 14), ('D2', 15), ('D3', 16), ('D4', 17), ('D5', 18), ('D6', 19), ('D7', 20), ('D8', 21), ('D9', 22), ('D10', 23), ('D11', 24), ('D12', 25), ('D13', 26), ('D14', 27), ('D15', 28)) v(feature, idx)),
m AS (SELECT feature_b AS feature, max(abs(r)) AS max_abs_r FROM p GROUP BY 1)
SELECT o.feature, m.max_abs_r, coalesce(m.max_abs_r > 0.95, false) AS flagged FROM o LEFT JOIN m ON o.feature = m.feature
