-- Categorical columns of train plus identity by distinct values.
WITH t AS (SELECT DISTINCT * FROM train_transaction), i AS (SELECT DISTINCT * FROM train_identity),
j AS (SELECT * FROM t LEFT JOIN i USING (TransactionID)),
s AS (SELECT 'ProductCD' AS feature, count(DISTINCT ProductCD) AS nunique FROM j
  UNION ALL SELECT 'card1' AS feature, count(DISTINCT card1) AS nunique FROM j
  UNION ALL SELECT 'card2' AS feature, count(DISTINCT card2) AS nunique FROM j
  UNION ALL SELECT 'card3' AS feature, count(DISTINCT card3) AS nunique FROM j
  UNION ALL SELECT 'card4' AS feature, count(DISTINCT card4) AS nunique FROM j
  UNION ALL SELECT 'card5' AS feature, count(DISTINCT card5) AS nunique FROM j
  UNION ALL SELECT 'card6' AS feature, count(DISTINCT card6) AS nunique FROM j
  UNION ALL SELECT 'addr1' AS feature, count(DISTINCT addr1) AS nunique FROM j
  UNION ALL SELECT 'addr2' AS feature, count(DISTINCT addr2) AS nunique FROM j
  UNION ALL SELECT 'P_emaildomain' AS feature, count(DISTINCT P_emaildomain) AS nunique FROM j
  UNION ALL SELECT 'R_emaildomain' AS feature, count(DISTINCT R_emaildomain) AS nunique FROM j
  UNION ALL SELECT 'M1' AS feature, count(DISTINCT M1) AS nunique FROM j
  UNION ALL SELECT 'M2' AS feature, count(DISTINCT M2) AS nunique FROM j
  UNION ALL SELECT 'M3' AS feature, count(DISTINCT M3) AS nunique FROM j
  UNION ALL SELECT 'M4' AS feature, count(DISTINCT M4) AS nunique FROM j
  UNION ALL SELECT 'M5' AS feature, count(DISTINCT M5) AS nunique FROM j
  UNION ALL SELECT 'M6' AS feature, count(DISTINCT M6) AS nunique FROM j
  UNION ALL SELECT 'M7' AS feature, count(DISTINCT M7) AS nunique FROM j
  UNION ALL SELECT 'M8' AS feature, count(DISTINCT M8) AS nunique FROM j
  UNION ALL SELECT 'M9' AS feature, count(DISTINCT M9) AS nunique FROM j
  UNION ALL SELECT 'id_12' AS feature, count(DISTINCT id_12) AS nunique FROM j
  UNION ALL SELECT 'id_13' AS feature, count(DISTINCT id_13) AS nunique FROM j
  UNION ALL SELECT 'id_14' AS feature, count(DISTINCT id_14) AS nunique FROM j
  UNION ALL SELECT 'id_15' AS feature, count(DISTINCT id_15) AS nunique FROM j
  UNION ALL SELECT 'id_16' AS feature, count(DISTINCT id_16) AS nunique FROM j
  UNION ALL SELECT 'id_17' AS feature, count(DISTINCT id_17) AS nunique FROM j
  UNION ALL SELECT 'id_18' AS feature, count(DISTINCT id_18) AS nunique FROM j
  UNION ALL SELECT 'id_19' AS feature, count(DISTINCT id_19) AS nunique FROM j
  UNION ALL SELECT 'id_20' AS feature, count(DISTINCT id_20) AS nunique FROM j
  UNION ALL SELECT 'id_21' AS feature, count(DISTINCT id_21) AS nunique FROM j
  UNION ALL SELECT 'id_22' AS feature, count(DISTINCT id_22) AS nunique FROM j
  UNION ALL SELECT 'id_23' AS feature, count(DISTINCT id_23) AS nunique FROM j
  UNION ALL SELECT 'id_24' AS feature, count(DISTINCT id_24) AS nunique FROM j
  UNION ALL SELECT 'id_25' AS feature, count(DISTINCT id_25) AS nunique FROM j
  UNION ALL SELECT 'id_26' AS feature, count(DISTINCT id_26) AS nunique FROM j
  UNION ALL SELECT 'id_27' AS feature, count(DISTINCT id_27) AS nunique FROM j
  UNION ALL SELECT 'id_28' AS feature, count(DISTINCT id_28) AS nunique FROM j
  UNION ALL SELECT 'id_29' AS feature, count(DISTINCT id_29) AS nunique FROM j
  UNION ALL SELECT 'id_30' AS feature, count(DISTINCT id_30) AS nunique FROM j
  UNION ALL SELECT 'id_31' AS feature, count(DISTINCT id_31) AS nunique FROM j
  UNION ALL SELECT 'id_32' AS feature, count(DISTINCT id_32) AS nunique FROM j
  UNION ALL SELECT 'id_33' AS feature, count(DISTINCT id_33) AS nunique FROM j
  UNION ALL SELECT 'id_34' AS feature, count(DISTINCT id_34) AS nunique FROM j
  UNION ALL SELECT 'id_35' AS feature, count(DISTINCT id_35) AS nunique FROM j
  UNION ALL SELECT 'id_36' AS feature, count(DISTINCT id_36) AS nunique FROM j
  UNION ALL SELECT 'id_37' AS feature, count(DISTINCT id_37) AS nunique FROM j
  UNION ALL SELECT 'id_38' AS feature, count(DISTINCT id_38) AS nunique FROM j
  UNION ALL SELECT 'DeviceType' AS feature, count(DISTINCT DeviceType) AS nunique FROM j
  UNION ALL SELECT 'DeviceInfo' AS feature, count(DISTINCT DeviceInfo) AS nunique FROM j)
SELECT feature, nunique, row_number() OVER (ORDER BY nunique DESC, feature)::INT AS rank FROM s
