-- Issuer-combination counts and the share sharing the billing country.
WITH p AS (SELECT DISTINCT 'train' AS split, TransactionID, (CASE WHEN isnan(card3) THEN NULL ELSE card3 END) AS card3, (CASE WHEN isnan(card5) THEN NULL ELSE card5 END) AS card5, (CASE WHEN isnan(addr2) THEN NULL ELSE addr2 END) AS addr2 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test' AS split, TransactionID, (CASE WHEN isnan(card3) THEN NULL ELSE card3 END) AS card3, (CASE WHEN isnan(card5) THEN NULL ELSE card5 END) AS card5, (CASE WHEN isnan(addr2) THEN NULL ELSE addr2 END) AS addr2 FROM test_transaction),
b AS (SELECT card3, card5, count(*) AS n FROM p WHERE card3 IS NOT NULL AND card5 IS NOT NULL GROUP BY ALL),
a AS (SELECT card3, card5, addr2, count(*) AS n FROM p WHERE card3 IS NOT NULL AND card5 IS NOT NULL AND addr2 IS NOT NULL GROUP BY ALL)
SELECT p.TransactionID, p.split, b.n AS bank_type, a.n / b.n AS address_match
FROM p LEFT JOIN b ON p.card3 = b.card3 AND p.card5 = b.card5
       LEFT JOIN a ON p.card3 = a.card3 AND p.card5 = a.card5 AND p.addr2 = a.addr2
