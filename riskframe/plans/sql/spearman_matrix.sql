-- Spearman rho of C1..C14 and the label after filling with -999.
WITH t AS (SELECT DISTINCT TransactionID, isFraud, coalesce((CASE WHEN isnan(C1) THEN NULL ELSE C1 END), -999) AS C1, coalesce((CASE WHEN isnan(C2) THEN NULL ELSE C2 END), -999) AS C2, coalesce((CASE WHEN isnan(C3) THEN NULL ELSE C3 END), -999) AS C3, coalesce((CASE WHEN isnan(C4) THEN NULL ELSE C4 END), -999) AS C4, coalesce((CASE WHEN isnan(C5) THEN NULL ELSE C5 END), -999) AS C5, coalesce((CASE WHEN isnan(C6) THEN NULL ELSE C6 END), -999) AS C6, coalesce((CASE WHEN isnan(C7) THEN NULL ELSE C7 END), -999) AS C7, coalesce((CASE WHEN isnan(C8) THEN NULL ELSE C8 END), -999) AS C8, coalesce((CASE WHEN isnan(C9) THEN NULL ELSE C9 END), -999) AS C9, coalesce((CASE WHEN isnan(C10) THEN NULL ELSE C10 END), -999) AS C10, coalesce((CASE WHEN isnan(C11) THEN NULL ELSE C11 END), -999) AS C11, coalesce((CASE WHEN isnan(C12) THEN NULL ELSE C12 END), -999) AS C12, coalesce((CASE WHEN isnan(C13) THEN NULL ELSE C13 END), -999) AS C13, coalesce((CASE WHEN isnan(C14) THEN NULL ELSE C14 END), -999) AS C14 FROM train_transaction),
r AS (SELECT (rank() OVER (ORDER BY C1) + count(*) OVER (PARTITION BY C1) - 1 + rank() OVER (ORDER BY C1)) / 2.0 AS C1, (rank() OVER (ORDER BY C2) + count(*) OVER (PARTITION BY C2) - 1 + rank() OVER (ORDER BY C2)) / 2.0 AS C2, (rank() OVER (ORDER BY C3) + count(*) OVER (PARTITION BY C3) - 1 + rank() OVER (ORDER BY C3)) / 2.0 AS C3, (rank() OVER (ORDER BY C4) + count(*) OVER (PARTITION BY C4) - 1 + rank() OVER (ORDER BY C4)) / 2.0 AS C4, (rank() OVER (ORDER BY C5) + count(*) OVER (PARTITION BY C5) - 1 + rank() OVER (ORDER BY C5)) / 2.0 AS C5, (rank() OVER (ORDER BY C6) + count(*) OVER (PARTITION BY C6) - 1 + rank() OVER (ORDER BY C6)) / 2.0 AS C6, (rank() OVER (ORDER BY C7) + count(*) OVER (PARTITION BY C7) - 1 + rank() OVER (ORDER BY C7)) / 2.0 AS C7, (rank() OVER (ORDER BY C8) + count(*) OVER (PARTITION BY C8) - 1 + rank() OVER (ORDER BY C8)) / 2.0 AS C8, (rank() OVER (ORDER BY C9) + count(*) OVER (PARTITION BY C9) - 1 + rank() OVER (ORDER BY C9)) / 2.0 AS C9, (rank() OVER (ORDER BY C10) + count(*) OVER (PARTITION BY C10) - 1 + rank() OVER (ORDER BY C10)) / 2.0 AS C10, (rank() OVER (ORDER BY C11) + count(*) OVER (PARTITION BY C11) - 1 + rank() OVER (ORDER BY C11)) / 2.0 AS C11, (rank() OVER (ORDER BY C12) + count(*) OVER (PARTITION BY C12) - 1 + rank() OVER (ORDER BY C12)) / 2.0 AS C12, (rank() OVER (ORDER BY C13) + count(*) OVER (PARTITION BY C13) - 1 + rank() OVER (ORDER BY C13)) / 2.0 AS C13, (rank() OVER (ORDER BY C14) + count(*) OVER (PARTITION BY C14) - 1 + rank() OVER (ORDER BY C14)) / 2.0 AS C14, (rank() OVER (ORDER BY isFraud) + count(*) OVER (PARTITION BY isFraud) - 1 + rank() OVER (ORDER BY isFraud)) / 2.0 AS isFraud FROM t)
SELECT 'C1' AS feature_a, 'C2' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C2) > 0 THEN corr(C2, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C3' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C3) > 0 THEN corr(C3, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C4' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C4) > 0 THEN corr(C4, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C5' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C5) > 0 THEN corr(C5, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C6' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C6) > 0 THEN corr(C6, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C7' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C7) > 0 THEN corr(C7, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C8' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C8) > 0 THEN corr(C8, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C9' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C9) > 0 THEN corr(C9, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C10' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C10) > 0 THEN corr(C10, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C11' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C11) > 0 THEN corr(C11, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C12' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C12) > 0 THEN corr(C12, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C13) > 0 THEN corr(C13, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(C14) > 0 THEN corr(C14, C1) END AS rho FROM r
  UNION ALL SELECT 'C1' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C1) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C1) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C3' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C3) > 0 THEN corr(C3, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C4' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C4) > 0 THEN corr(C4, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C5' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C5) > 0 THEN corr(C5, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C6' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C6) > 0 THEN corr(C6, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C7' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C7) > 0 THEN corr(C7, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C8' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C8) > 0 THEN corr(C8, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C9' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C9) > 0 THEN corr(C9, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C10' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C10) > 0 THEN corr(C10, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C11' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C11) > 0 THEN corr(C11, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C12' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C12) > 0 THEN corr(C12, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C13) > 0 THEN corr(C13, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(C14) > 0 THEN corr(C14, C2) END AS rho FROM r
  UNION ALL SELECT 'C2' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C2) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C2) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'C4' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(C4) > 0 THEN corr(C4, C3) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'C5' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(C5) > 0 THEN corr(C5, C3) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'C6' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(C6) > 0 THEN corr(C6, C3) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'C7' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(C7) > 0 THEN corr(C7, C3) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'C8' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(C8) > 0 THEN corr(C8, C3) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'C9' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(C9) > 0 THEN corr(C9, C3) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'C10' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(C10) > 0 THEN corr(C10, C3) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'C11' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(C11) > 0 THEN corr(C11, C3) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'C12' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(C12) > 0 THEN corr(C12, C3) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(C13) > 0 THEN corr(C13, C3) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(C14) > 0 THEN corr(C14, C3) END AS rho FROM r
  UNION ALL SELECT 'C3' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C3) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C3) END AS rho FROM r
  UNION ALL SELECT 'C4' AS feature_a, 'C5' AS feature_b, CASE WHEN var_pop(C4) > 0 AND var_pop(C5) > 0 THEN corr(C5, C4) END AS rho FROM r
  UNION ALL SELECT 'C4' AS feature_a, 'C6' AS feature_b, CASE WHEN var_pop(C4) > 0 AND var_pop(C6) > 0 THEN corr(C6, C4) END AS rho FROM r
  UNION ALL SELECT 'C4' AS feature_a, 'C7' AS feature_b, CASE WHEN var_pop(C4) > 0 AND var_pop(C7) > 0 THEN corr(C7, C4) END AS rho FROM r
  UNION ALL SELECT 'C4' AS feature_a, 'C8' AS feature_b, CASE WHEN var_pop(C4) > 0 AND var_pop(C8) > 0 THEN corr(C8, C4) END AS rho FROM r
  UNION ALL SELECT 'C4' AS feature_a, 'C9' AS feature_b, CASE WHEN var_pop(C4) > 0 AND var_pop(C9) > 0 THEN corr(C9, C4) END AS rho FROM r
  UNION ALL SELECT 'C4' AS feature_a, 'C10' AS feature_b, CASE WHEN var_pop(C4) > 0 AND var_pop(C10) > 0 THEN corr(C10, C4) END AS rho FROM r
  UNION ALL SELECT 'C4' AS feature_a, 'C11' AS feature_b, CASE WHEN var_pop(C4) > 0 AND var_pop(C11) > 0 THEN corr(C11, C4) END AS rho FROM r
  UNION ALL SELECT 'C4' AS feature_a, 'C12' AS feature_b, CASE WHEN var_pop(C4) > 0 AND var_pop(C12) > 0 THEN corr(C12, C4) END AS rho FROM r
  UNION ALL SELECT 'C4' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C4) > 0 AND var_pop(C13) > 0 THEN corr(C13, C4) END AS rho FROM r
  UNION ALL SELECT 'C4' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C4) > 0 AND var_pop(C14) > 0 THEN corr(C14, C4) END AS rho FROM r
  UNION ALL SELECT 'C4' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C4) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C4) END AS rho FROM r
  UNION ALL SELECT 'C5' AS feature_a, 'C6' AS feature_b, CASE WHEN var_pop(C5) > 0 AND var_pop(C6) > 0 THEN corr(C6, C5) END AS rho FROM r
  UNION ALL SELECT 'C5' AS feature_a, 'C7' AS feature_b, CASE WHEN var_pop(C5) > 0 AND var_pop(C7) > 0 THEN corr(C7, C5) END AS rho FROM r
  UNION ALL SELECT 'C5' AS feature_a, 'C8' AS feature_b, CASE WHEN var_pop(C5) > 0 AND var_pop(C8) > 0 THEN corr(C8, C5) END AS rho FROM r
  UNION ALL SELECT 'C5' AS feature_a, 'C9' AS feature_b, CASE WHEN var_pop(C5) > 0 AND var_pop(C9) > 0 THEN corr(C9, C5) END AS rho FROM r
  UNION ALL SELECT 'C5' AS feature_a, 'C10' AS feature_b, CASE WHEN var_pop(C5) > 0 AND var_pop(C10) > 0 THEN corr(C10, C5) END AS rho FROM r
  UNION ALL SELECT 'C5' AS feature_a, 'C11' AS feature_b, CASE WHEN var_pop(C5) > 0 AND var_pop(C11) > 0 THEN corr(C11, C5) END AS rho FROM r
  UNION ALL SELECT 'C5' AS feature_a, 'C12' AS feature_b, CASE WHEN var_pop(C5) > 0 AND var_pop(C12) > 0 THEN corr(C12, C5) END AS rho FROM r
  UNION ALL SELECT 'C5' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C5) > 0 AND var_pop(C13) > 0 THEN corr(C13, C5) END AS rho FROM r
  UNION ALL SELECT 'C5' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C5) > 0 AND var_pop(C14) > 0 THEN corr(C14, C5) END AS rho FROM r
  UNION ALL SELECT 'C5' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C5) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C5) END AS rho FROM r
  UNION ALL SELECT 'C6' AS feature_a, 'C7' AS feature_b, CASE WHEN var_pop(C6) > 0 AND var_pop(C7) > 0 THEN corr(C7, C6) END AS rho FROM r
  UNION ALL SELECT 'C6' AS feature_a, 'C8' AS feature_b, CASE WHEN var_pop(C6) > 0 AND var_pop(C8) > 0 THEN corr(C8, C6) END AS rho FROM r
  UNION ALL SELECT 'C6' AS feature_a, 'C9' AS feature_b, CASE WHEN var_pop(C6) > 0 AND var_pop(C9) > 0 THEN corr(C9, C6) END AS rho FROM r
  UNION ALL SELECT 'C6' AS feature_a, 'C10' AS feature_b, CASE WHEN var_pop(C6) > 0 AND var_pop(C10) > 0 THEN corr(C10, C6) END AS rho FROM r
  UNION ALL SELECT 'C6' AS feature_a, 'C11' AS feature_b, CASE WHEN var_pop(C6) > 0 AND var_pop(C11) > 0 THEN corr(C11, C6) END AS rho FROM r
  UNION ALL SELECT 'C6' AS feature_a, 'C12' AS feature_b, CASE WHEN var_pop(C6) > 0 AND var_pop(C12) > 0 THEN corr(C12, C6) END AS rho FROM r
  UNION ALL SELECT 'C6' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C6) > 0 AND var_pop(C13) > 0 THEN corr(C13, C6) END AS rho FROM r
  UNION ALL SELECT 'C6' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C6) > 0 AND var_pop(C14) > 0 THEN corr(C14, C6) END AS rho FROM r
  UNION ALL SELECT 'C6' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C6) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C6) END AS rho FROM r
  UNION ALL SELECT 'C7' AS feature_a, 'C8' AS feature_b, CASE WHEN var_pop(C7) > 0 AND var_pop(C8) > 0 THEN corr(C8, C7) END AS rho FROM r
  UNION ALL SELECT 'C7' AS feature_a, 'C9' AS feature_b, CASE WHEN var_pop(C7) > 0 AND var_pop(C9) > 0 THEN corr(C9, C7) END AS rho FROM r
  UNION ALL SELECT 'C7' AS feature_a, 'C10' AS feature_b, CASE WHEN var_pop(C7) > 0 AND var_pop(C10) > 0 THEN corr(C10, C7) END AS rho FROM r
  UNION ALL SELECT 'C7' AS feature_a, 'C11' AS feature_b, CASE WHEN var_pop(C7) > 0 AND var_pop(C11) > 0 THEN corr(C11, C7) END AS rho FROM r
  UNION ALL SELECT 'C7' AS feature_a, 'C12' AS feature_b, CASE WHEN var_pop(C7) > 0 AND var_pop(C12) > 0 THEN corr(C12, C7) END AS rho FROM r
  UNION ALL SELECT 'C7' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C7) > 0 AND var_pop(C13) > 0 THEN corr(C13, C7) END AS rho FROM r
  UNION ALL SELECT 'C7' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C7) > 0 AND var_pop(C14) > 0 THEN corr(C14, C7) END AS rho FROM r
  UNION ALL SELECT 'C7' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C7) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C7) END AS rho FROM r
  UNION ALL SELECT 'C8' AS feature_a, 'C9' AS feature_b, CASE WHEN var_pop(C8) > 0 AND var_pop(C9) > 0 THEN corr(C9, C8) END AS rho FROM r
  UNION ALL SELECT 'C8' AS feature_a, 'C10' AS feature_b, CASE WHEN var_pop(C8) > 0 AND var_pop(C10) > 0 THEN corr(C10, C8) END AS rho FROM r
  UNION ALL SELECT 'C8' AS feature_a, 'C11' AS feature_b, CASE WHEN var_pop(C8) > 0 AND var_pop(C11) > 0 THEN corr(C11, C8) END AS rho FROM r
  UNION ALL SELECT 'C8' AS feature_a, 'C12' AS feature_b, CASE WHEN var_pop(C8) > 0 AND var_pop(C12) > 0 THEN corr(C12, C8) END AS rho FROM r
  UNION ALL SELECT 'C8' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C8) > 0 AND var_pop(C13) > 0 THEN corr(C13, C8) END AS rho FROM r
  UNION ALL SELECT 'C8' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C8) > 0 AND var_pop(C14) > 0 THEN corr(C14, C8) END AS rho FROM r
  UNION ALL SELECT 'C8' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C8) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C8) END AS rho FROM r
  UNION ALL SELECT 'C9' AS feature_a, 'C10' AS feature_b, CASE WHEN var_pop(C9) > 0 AND var_pop(C10) > 0 THEN corr(C10, C9) END AS rho FROM r
  UNION ALL SELECT 'C9' AS feature_a, 'C11' AS feature_b, CASE WHEN var_pop(C9) > 0 AND var_pop(C11) > 0 THEN corr(C11, C9) END AS rho FROM r
  UNION ALL SELECT 'C9' AS feature_a, 'C12' AS feature_b, CASE WHEN var_pop(C9) > 0 AND var_pop(C12) > 0 THEN corr(C12, C9) END AS rho FROM r
  UNION ALL SELECT 'C9' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C9) > 0 AND var_pop(C13) > 0 THEN corr(C13, C9) END AS rho FROM r
  UNION ALL SELECT 'C9' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C9) > 0 AND var_pop(C14) > 0 THEN corr(C14, C9) END AS rho FROM r
  UNION ALL SELECT 'C9' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C9) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C9) END AS rho FROM r
  UNION ALL SELECT 'C10' AS feature_a, 'C11' AS feature_b, CASE WHEN var_pop(C10) > 0 AND var_pop(C11) > 0 THEN corr(C11, C10) END AS rho FROM r
  UNION ALL SELECT 'C10' AS feature_a, 'C12' AS feature_b, CASE WHEN var_pop(C10) > 0 AND var_pop(C12) > 0 THEN corr(C12, C10) END AS rho FROM r
  UNION ALL SELECT 'C10' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C10) > 0 AND var_pop(C13) > 0 THEN corr(C13, C10) END AS rho FROM r
  UNION ALL SELECT 'C10' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C10) > 0 AND var_pop(C14) > 0 THEN corr(C14, C10) END AS rho FROM r
  UNION ALL SELECT 'C10' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C10) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C10) END AS rho FROM r
  UNION ALL SELECT 'C11' AS feature_a, 'C12' AS feature_b, CASE WHEN var_pop(C11) > 0 AND var_pop(C12) > 0 THEN corr(C12, C11) END AS rho FROM r
  UNION ALL SELECT 'C11' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C11) > 0 AND var_pop(C13) > 0 THEN corr(C13, C11) END AS rho FROM r
  UNION ALL SELECT 'C11' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C11) > 0 AND var_pop(C14) > 0 THEN corr(C14, C11) END AS rho FROM r
  UNION ALL SELECT 'C11' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C11) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C11) END AS rho FROM r
  UNION ALL SELECT 'C12' AS feature_a, 'C13' AS feature_b, CASE WHEN var_pop(C12) > 0 AND var_pop(C13) > 0 THEN corr(C13, C12) END AS rho FROM r
  UNION ALL SELECT 'C12' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C12) > 0 AND var_pop(C14) > 0 THEN corr(C14, C12) END AS rho FROM r
  UNION ALL SELECT 'C12' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C12) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C12) END AS rho FROM r
  UNION ALL SELECT 'C13' AS feature_a, 'C14' AS feature_b, CASE WHEN var_pop(C13) > 0 AND var_pop(C14) > 0 THEN corr(C14, C13) END AS rho FROM r
  UNION ALL SELECT 'C13' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C13) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C13) END AS rho FROM r
  UNION ALL SELECT 'C14' AS feature_a, 'isFraud' AS feature_b, CASE WHEN var_pop(C14) > 0 AND var_pop(isFraud) > 0 THEN corr(isFraud, C14) END AS rho FROM r
