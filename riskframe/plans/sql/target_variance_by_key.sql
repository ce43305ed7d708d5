-- Train label variance of card1, card2 and addr1 groups.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, isFraud, card1 AS card1, (CASE WHEN isnan(card2) THEN NULL ELSE card2 END) AS card2, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, NULL::BIGINT AS isFraud, card1 AS card1, (CASE WHEN isnan(card2) THEN NULL ELSE card2 END) AS card2, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1 FROM test_transaction),
a AS (SELECT card1, var_samp(isFraud) AS v FROM p WHERE split = 'train' AND card1 IS NOT NULL GROUP BY card1),
b AS (SELECT card2, var_samp(isFraud) AS v FROM p WHERE split = 'train' AND card2 IS NOT NULL GROUP BY card2),
c AS (SELECT addr1, var_samp(isFraud) AS v FROM p WHERE split = 'train' AND addr1 IS NOT NULL GROUP BY addr1)
SELECT p.TransactionID, p.split, a.v AS card1_target_var, b.v AS card2_target_var, c.v AS addr1_target_var
FROM p LEFT JOIN a ON p.card1 = a.card1 LEFT JOIN b ON p.card2 = b.card2 LEFT JOIN c ON p.addr1 = c.addr1
