-- Card-holder frequency, cents statistics, and cents crossed with product and day of month.
WITH pooled AS (
  SELECT DISTINCT 'train' AS split, TransactionID, isFraud, TransactionDT, TransactionAmt, ProductCD, card1, card2, card3, card4 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test', TransactionID, NULL, TransactionDT, TransactionAmt, ProductCD, card1, card2, card3, card4 FROM test_transaction),
p AS (SELECT *, round_even(TransactionAmt - floor(TransactionAmt), 6) AS cents,
  day(TIMESTAMP '2017-12-01' + to_seconds(TransactionDT)) AS day FROM pooled),
uid AS (SELECT card1, card2, card3, card4, count(*) AS n, var_samp(cents) AS v,
  row_number() OVER (ORDER BY card1 NULLS FIRST, card2 NULLS FIRST, card3 NULLS FIRST, card4 NULLS FIRST) - 1 AS code FROM p GROUP BY card1, card2, card3, card4),
card AS (SELECT card1, var_samp(cents) AS v FROM p GROUP BY card1),
seen AS (SELECT cents, bool_or(split = 'train') AS in_train, bool_or(split = 'test') AS in_test FROM p GROUP BY cents),
pc AS (SELECT ProductCD, cents, var_samp(isFraud) AS v FROM p GROUP BY ALL),
dc AS (SELECT day, cents, var_samp(isFraud) AS v, count(*) AS n FROM p GROUP BY ALL)
SELECT p.TransactionID, p.split, uid.n AS uid_fq_enc, uid.code AS uid_code,
  (CASE WHEN p.split = 'train' THEN seen.in_test ELSE seen.in_train END)::INT AS cents_check,
  card.v AS card1_cents_var, uid.v AS uid_cents_var,
  pc.v AS product_cents_target_var, dc.v AS day_cents_target_var, dc.n AS day_cents_fq_enc
FROM p JOIN uid ON p.card1 = uid.card1 AND p.card2 IS NOT DISTINCT FROM uid.card2
    AND p.card3 IS NOT DISTINCT FROM uid.card3 AND p.card4 IS NOT DISTINCT FROM uid.card4
  JOIN card ON p.card1 = card.card1 JOIN seen ON p.cents = seen.cents
  JOIN pc ON p.ProductCD = pc.ProductCD AND p.cents = pc.cents JOIN dc ON p.day = dc.day AND p.cents = dc.cents
