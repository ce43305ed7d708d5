-- The four runs' scores side by side.
WITH s AS (SELECT DISTINCT * FROM run_scores)
SELECT TransactionID, max(isFraud) FILTER (WHERE run_name = 'by_day') AS td0, max(isFraud) FILTER (WHERE run_name = 'by_month') AS td1,
       max(isFraud) FILTER (WHERE run_name = 'by_hour') AS td2, max(isFraud) FILTER (WHERE run_name = 'by_dow') AS td3
FROM s GROUP BY TransactionID
