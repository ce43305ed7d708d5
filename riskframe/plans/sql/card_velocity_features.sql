-- Payments of the same card holder in the hour, day and week before each transaction.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, TransactionDT AS t, TransactionAmt AS a, card1,
    CASE WHEN isnan(card2) THEN NULL ELSE card2 END AS card2, CASE WHEN isnan(card3) THEN NULL ELSE card3 END AS card3, card4 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, TransactionDT AS t, TransactionAmt AS a, card1,
    CASE WHEN isnan(card2) THEN NULL ELSE card2 END AS card2, CASE WHEN isnan(card3) THEN NULL ELSE card3 END AS card3, card4 FROM test_transaction)
SELECT TransactionID, split,
  count(*) OVER (h RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) AS count_1h,
  count(*) OVER (h RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS count_1d,
  count(*) OVER (h RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING) AS count_7d,
  coalesce(sum(a) OVER (h RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING), 0) AS amount_1d,
  coalesce(sum(a) OVER (h RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING), 0) AS amount_7d,
  t - max(t) OVER (h RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seconds_since_last
FROM p WINDOW h AS (PARTITION BY card1, card2, card3, card4 ORDER BY t)
