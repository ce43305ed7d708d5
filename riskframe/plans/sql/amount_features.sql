-- Overlap flag, pooled amount variances per card code and holder, log amount.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, card1 AS card1, (CASE WHEN isnan(card2) THEN NULL ELSE card2 END) AS card2, (CASE WHEN isnan(card3) THEN NULL ELSE card3 END) AS card3, card4 AS card4, (CASE WHEN isnan(card5) THEN NULL ELSE card5 END) AS card5 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, card1 AS card1, (CASE WHEN isnan(card2) THEN NULL ELSE card2 END) AS card2, (CASE WHEN isnan(card3) THEN NULL ELSE card3 END) AS card3, card4 AS card4, (CASE WHEN isnan(card5) THEN NULL ELSE card5 END) AS card5 FROM test_transaction),
s AS (SELECT TransactionAmt, bool_or(split = 'train') AS in_train, bool_or(split = 'test') AS in_test FROM p GROUP BY TransactionAmt),
g1 AS (SELECT card1, var_samp(TransactionAmt) AS v FROM p WHERE card1 IS NOT NULL GROUP BY card1),
g2 AS (SELECT card2, var_samp(TransactionAmt) AS v FROM p WHERE card2 IS NOT NULL GROUP BY card2),
g3 AS (SELECT card3, var_samp(TransactionAmt) AS v FROM p WHERE card3 IS NOT NULL GROUP BY card3),
g5 AS (SELECT card5, var_samp(TransactionAmt) AS v FROM p WHERE card5 IS NOT NULL GROUP BY card5),
u AS (SELECT card1, card2, card3, card4, var_samp(TransactionAmt) AS v FROM p GROUP BY ALL)
SELECT p.TransactionID, p.split, ln(1 + p.TransactionAmt) AS TransactionAmt,
  (CASE WHEN p.split = 'train' THEN s.in_test ELSE s.in_train END)::INT AS TransactionAmt_check,
  g1.v AS card1_TransactionAmt_var, g2.v AS card2_TransactionAmt_var, g3.v AS card3_TransactionAmt_var,
  g5.v AS card5_TransactionAmt_var, u.v AS uid_TransactionAmt_var
FROM p JOIN s ON p.TransactionAmt IS NOT DISTINCT FROM s.TransactionAmt
  LEFT JOIN g1 ON p.card1 = g1.card1 LEFT JOIN g2 ON p.card2 = g2.card2
  LEFT JOIN g3 ON p.card3 = g3.card3 LEFT JOIN g5 ON p.card5 = g5.card5
  LEFT JOIN u ON p.card1 IS NOT DISTINCT FROM u.card1 AND p.card2 IS NOT DISTINCT FROM u.card2
            AND p.card3 IS NOT DISTINCT FROM u.card3 AND p.card4 IS NOT DISTINCT FROM u.card4
