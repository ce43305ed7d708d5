-- Missing day deltas as the train mean.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1, (CASE WHEN isnan(D2) THEN NULL ELSE D2 END) AS D2, (CASE WHEN isnan(D3) THEN NULL ELSE D3 END) AS D3, (CASE WHEN isnan(D4) THEN NULL ELSE D4 END) AS D4, (CASE WHEN isnan(D5) THEN NULL ELSE D5 END) AS D5, (CASE WHEN isnan(D6) THEN NULL ELSE D6 END) AS D6, (CASE WHEN isnan(D7) THEN NULL ELSE D7 END) AS D7, (CASE WHEN isnan(D8) THEN NULL ELSE D8 END) AS D8, (CASE WHEN isnan(D9) THEN NULL ELSE D9 END) AS D9, (CASE WHEN isnan(D10) THEN NULL ELSE D10 END) AS D10, (CASE WHEN isnan(D11) THEN NULL ELSE D11 END) AS D11, (CASE WHEN isnan(D12) THEN NULL ELSE D12 END) AS D12, (CASE WHEN isnan(D13) THEN NULL ELSE D13 END) AS D13, (CASE WHEN isnan(D14) THEN NULL ELSE D14 END) AS D14, (CASE WHEN isnan(D15) THEN NULL ELSE D15 END) AS D15 FROM train_transaction),
m AS (SELECT avg(D1) AS m_D1, avg(D2) AS m_D2, avg(D3) AS m_D3, avg(D4) AS m_D4, avg(D5) AS m_D5, avg(D6) AS m_D6, avg(D7) AS m_D7, avg(D8) AS m_D8, avg(D9) AS m_D9, avg(D10) AS m_D10, avg(D11) AS m_D11, avg(D12) AS m_D12, avg(D13) AS m_D13, avg(D14) AS m_D14, avg(D15) AS m_D15 FROM t)
SELECT TransactionID, coalesce(D1, m_D1) AS D1, coalesce(D2, m_D2) AS D2, coalesce(D3, m_D3) AS D3, coalesce(D4, m_D4) AS D4, coalesce(D5, m_D5) AS D5, coalesce(D6, m_D6) AS D6, coalesce(D7, m_D7) AS D7, coalesce(D8, m_D8) AS D8, coalesce(D9, m_D9) AS D9, coalesce(D10, m_D10) AS D10, coalesce(D11, m_D11) AS D11, coalesce(D12, m_D12) AS D12, coalesce(D13, m_D13) AS D13, coalesce(D14, m_D14) AS D14, coalesce(D15, m_D15) AS D15 FROM t, m
