-- Rows of both tables that share a value and its product; missing is a value too.
WITH pooled AS (
  SELECT DISTINCT 'train' AS split, TransactionID, ProductCD, V126, V306, C1, C13, D1, D3 FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test', TransactionID, ProductCD, V126, V306, C1, C13, D1, D3 FROM test_transaction),
p AS (SELECT split, TransactionID, ProductCD,
  CASE WHEN isnan(COLUMNS('^[VCD]\d+$')) THEN -999 ELSE coalesce(COLUMNS('^[VCD]\d+$'), -999) END FROM pooled)
SELECT TransactionID, split,
  count(*) OVER (PARTITION BY V126, ProductCD) AS V126_ProductCD_fq_enc,
  count(*) OVER (PARTITION BY V306, ProductCD) AS V306_ProductCD_fq_enc,
  count(*) OVER (PARTITION BY V126) AS V126_fractional_fq_enc,
  count(*) OVER (PARTITION BY C1, ProductCD) AS C1_ProductCD_fq_enc,
  count(*) OVER (PARTITION BY C13, ProductCD) AS C13_ProductCD_fq_enc,
  count(*) OVER (PARTITION BY D1, ProductCD) AS D1_ProductCD_fq_enc,
  count(*) OVER (PARTITION BY D3, ProductCD) AS D3_ProductCD_fq_enc
FROM p
