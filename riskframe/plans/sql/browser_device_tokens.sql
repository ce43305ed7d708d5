-- First three single-space tokens of id_31 and DeviceInfo.
WITH i AS (SELECT DISTINCT 'train' AS split, TransactionID, id_31, DeviceInfo FROM train_identity
  UNION ALL SELECT DISTINCT 'test', TransactionID, id_31, DeviceInfo FROM test_identity),
s AS (SELECT *, string_split(id_31, ' ') AS a, string_split(DeviceInfo, ' ') AS b FROM i)
SELECT TransactionID, split, a[1] AS id_31_browser_name, a[2] AS id_31_browser_name_or_version, a[3] AS id_31_browser_version,
       b[1] AS DeviceInfo_name, b[2] AS DeviceInfo_version, b[3] AS DeviceInfo_Build
FROM s
