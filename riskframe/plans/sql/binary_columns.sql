-- Numeric train columns whose values are all 0 or 1.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, isFraud AS isFraud, TransactionDT AS TransactionDT, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, ProductCD AS ProductCD, card1 AS card1, (CASE WHEN isnan(card2) THEN NULL ELSE card2 END) AS card2, (CASE WHEN isnan(card3) THEN NULL ELSE card3 END) AS card3, card4 AS card4, (CASE WHEN isnan(card5) THEN NULL ELSE card5 END) AS card5, card6 AS card6, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1, (CASE WHEN isnan(addr2) THEN NULL ELSE addr2 END) AS addr2, (CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END) AS dist1, (CASE WHEN isnan(dist2) THEN NULL ELSE dist2 END) AS dist2, P_emaildomain AS P_emaildomain, R_emaildomain AS R_emaildomain, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(C2) THEN NULL ELSE C2 END) AS C2, (CASE WHEN isnan(C3) THEN NULL ELSE C3 END) AS C3, (CASE WHEN isnan(C4) THEN NULL ELSE C4 END) AS C4, (CASE WHEN isnan(C5) THEN NULL ELSE C5 END) AS C5, (CASE WHEN isnan(C6) THEN NULL ELSE C6 END) AS C6, (CASE WHEN isnan(C7) THEN NULL ELSE C7 END) AS C7, (CASE WHEN isnan(C8) THEN NULL ELSE C8 END) AS C8, (CASE WHEN isnan(C9) THEN NULL ELSE C9 END) AS C9, (CASE WHEN isnan(C10) THEN NULL ELSE C10 END) AS C10, (CASE WHEN isnan(C11) THEN NULL ELSE C11 END) AS C11, (CASE WHEN isnan(C12) THEN NULL ELSE C12 END) AS C12, (CASE WHEN isnan(C13) THEN NULL ELSE C13 END) AS C13, (CASE WHEN isnan(C14) THEN NULL ELSE C14 END) AS C14, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1, (CASE WHEN isnan(D2) THEN NULL ELSE D2 END) AS D2, (CASE WHEN isnan(D3) THEN NULL ELSE D3 END) AS D3, (CASE WHEN isnan(D4) THEN NULL ELSE D4 END) AS D4, (CASE WHEN isnan(D5) THEN NULL ELSE D5 END) AS D5, (CASE WHEN isnan(D6) THEN NULL ELSE D6 END) AS D6, (CASE WHEN isnan(D7) THEN NULL ELSE D7 END) AS D7, (CASE WHEN isnan(D8) THEN NULL ELSE D8 END) AS D8, (CASE WHEN isnan(D9) THEN NULL ELSE D9 END) AS D9, (CASE WHEN isnan(D10) THEN NULL ELSE D10 END) AS D10, (CASE WHEN isnan(D11) THEN NULL ELSE D11 END) AS D11, (CASE WHEN isnan(D12) THEN NULL ELSE D12 END) AS D12, (CASE WHEN isnan(D13) THEN NULL ELSE D13 END) AS D13, (CASE WHEN isnan(D14) THEN NULL ELSE D14 END) AS D14, (CASE WHEN isnan(D15) THEN NULL ELSE D15 END) AS D15, M1 AS M1, M2 AS M2, M3 AS M3, M4 AS M4, M5 AS M5, M6 AS M6, M7 AS M7, M8 AS M8, M9 AS M9, (CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS V1, (CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS V2, (CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS V3, (CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS V4, (CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS V5, (CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS V6, (CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS V7, (CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS V8, (CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS V9, (CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS V10, (CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS V11, (CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS V12, (CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS V13, (CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS V14, (CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS V15, (CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS V16, (CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS V17, (CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS V18, (CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS V19, (CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS V20, (CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS V21, (CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS V22, (CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS V23, (CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS V24, (CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS V25, (CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS V26, (CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS V27, (CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS V28, (CASE WHEN isnan(V29) THEN NULL ELSE V29 END) AS V29, (CASE WHEN isnan(V30) THEN NULL ELSE V30 END) AS V30, (CASE WHEN isnan(V31) THEN NULL ELSE V31 END) AS V31, (CASE WHEN isnan(V32) THEN NULL ELSE V32 END) AS V32, (CASE WHEN isnan(V33) THEN NULL ELSE V33 END) AS V33, (CASE WHEN isnan(V34) THEN NULL ELSE V34 END) AS V34, (CASE WHEN isnan(V35) THEN NULL ELSE V35 END) AS V35, (CASE WHEN isnan(V36) THEN NULL ELSE V36 END) AS V36, (CASE WHEN isnan(V37) THEN NULL ELSE V37 END) AS V37, (CASE WHEN isnan(V38) THEN NULL ELSE V38 END) AS V38, (CASE WHEN isnan(V39) THEN NULL ELSE V39 END) AS V39, (CASE WHEN isnan(V40) THEN NULL ELSE V40 END) AS V40, (CASE WHEN isnan(V96) THEN NULL ELSE V96 END) AS V96, (CASE WHEN isnan(V97) THEN NULL ELSE V97 END) AS V97, (CASE WHEN isnan(V98) THEN NULL ELSE V98 END) AS V98, (CASE WHEN isnan(V99) THEN NULL ELSE V99 END) AS V99, (CASE WHEN isnan(V100) THEN NULL ELSE V100 END) AS V100, (CASE WHEN isnan(V101) THEN NULL ELSE V101 END) AS V101, (CASE WHEN isnan(V102) THEN NULL ELSE V102 END) AS V102, (CASE WHEN isnan(V103) THEN NULL ELSE V103 END) AS V103, (CASE WHEN isnan(V104) THEN NULL ELSE V104 END) AS V104, (CASE WHEN isnan(V105) THEN NULL ELSE V105 END) AS V105, (CASE WHEN isnan(V106) THEN NULL ELSE V106 END) AS V106, (CASE WHEN isnan(V107) THEN NULL ELSE V107 END) AS V107, (CASE WHEN isnan(V108) THEN NULL ELSE V108 END) AS V108, (CASE WHEN isnan(V109) THEN NULL ELSE V109 END) AS V109, (CASE WHEN isnan(V110) THEN NULL ELSE V110 END) AS V110, (CASE WHEN isnan(V111) THEN NULL ELSE V111 END) AS V111, (CASE WHEN isnan(V112) THEN NULL ELSE V112 END) AS V112, (CASE WHEN isnan(V113) THEN NULL ELSE V113 END) AS V113, (CASE WHEN isnan(V114) THEN NULL ELSE V114 END) AS V114, (CASE WHEN isnan(V115) THEN NULL ELSE V115 END) AS V115, (CASE WHEN isnan(V116) THEN NULL ELSE V116 END) AS V116, (CASE WHEN isnan(V117) THEN NULL ELSE V117 END) AS V117, (CASE WHEN isnan(V118) THEN NULL ELSE V118 END) AS V118, (CASE WHEN isnan(V119) THEN NULL ELSE V119 END) AS V119, (CASE WHEN isnan(V120) THEN NULL ELSE V120 END) AS V120, (CASE WHEN isnan(V121) THEN NULL ELSE V121 END) AS V121, (CASE WHEN isnan(V122) THEN NULL ELSE V122 END) AS V122, (CASE WHEN isnan(V123) THEN NULL ELSE V123 END) AS V123, (CASE WHEN isnan(V124) THEN NULL ELSE V124 END) AS V124, (CASE WHEN isnan(V125) THEN NULL ELSE V125 END) AS V125, (CASE WHEN isnan(V126) THEN NULL ELSE V126 END) AS V126, (CASE WHEN isnan(V127) THEN NULL ELSE V127 END) AS V127, (CASE WHEN isnan(V128) THEN NULL ELSE V128 END) AS V128, (CASE WHEN isnan(V129) THEN NULL ELSE V129 END) AS V129, (CASE WHEN isnan(V130) THEN NULL ELSE V130 END) AS V130, (CASE WHEN isnan(V131) THEN NULL ELSE V131 END) AS V131, (CASE WHEN isnan(V132) THEN NULL ELSE V132 END) AS V132, (CASE WHEN isnan(V133) THEN NULL ELSE V133 END) AS V133, (CASE WHEN isnan(V134) THEN NULL ELSE V134 END) AS V134, (CASE WHEN isnan(V135) THEN NULL ELSE V135 END) AS V135, (CASE WHEN isnan(V136) THEN NULL ELSE V136 END) AS V136, (CASE WHEN isnan(V137) THEN NULL ELSE V137 END) AS V137, (CASE WHEN isnan(V279) THEN NULL ELSE V279 END) AS V279, (CASE WHEN isnan(V280) THEN NULL ELSE V280 END) AS V280, (CASE WHEN isnan(V281) THEN NULL ELSE V281 END) AS V281, (CASE WHEN isnan(V282) THEN NULL ELSE V282 END) AS V282, (CASE WHEN isnan(V283) THEN NULL ELSE V283 END) AS V283, (CASE WHEN isnan(V284) THEN NULL ELSE V284 END) AS V284, (CASE WHEN isnan(V285) THEN NULL ELSE V285 END) AS V285, (CASE WHEN isnan(V286) THEN NULL ELSE V286 END) AS V286, (CASE WHEN isnan(V287) THEN NULL ELSE V287 END) AS V287, (CASE WHEN isnan(V288) THEN NULL ELSE V288 END) AS V288, (CASE WHEN isnan(V289) THEN NULL ELSE V289 END) AS V289, (CASE WHEN isnan(V290) THEN NULL ELSE V290 END) AS V290, (CASE WHEN isnan(V291) THEN NULL ELSE V291 END) AS V291, (CASE WHEN isnan(V292) THEN NULL ELSE V292 END) AS V292, (CASE WHEN isnan(V293) THEN NULL ELSE V293 END) AS V293, (CASE WHEN isnan(V294) THEN NULL ELSE V294 END) AS V294, (CASE WHEN isnan(V295) THEN NULL ELSE V295 END) AS V295, (CASE WHEN isnan(V296) THEN NULL ELSE V296 END) AS V296, (CASE WHEN isnan(V297) THEN NULL ELSE V297 END) AS V297, (CASE WHEN isnan(V298) THEN NULL ELSE V298 END) AS V298, (CASE WHEN isnan(V299) THEN NULL ELSE V299 END) AS V299, (CASE WHEN isnan(V300) THEN NULL ELSE V300 END) AS V300, (CASE WHEN isnan(V301) THEN NULL ELSE V301 END) AS V301, (CASE WHEN isnan(V302) THEN NULL ELSE V302 END) AS V302, (CASE WHEN isnan(V303) THEN NULL ELSE V303 END) AS V303, (CASE WHEN isnan(V304) THEN NULL ELSE V304 END) AS V304, (CASE WHEN isnan(V305) THEN NULL ELSE V305 END) AS V305, (CASE WHEN isnan(V306) THEN NULL ELSE V306 END) AS V306, (CASE WHEN isnan(V307) THEN NULL ELSE V307 END) AS V307, (CASE WHEN isnan(V308) THEN NULL ELSE V308 END) AS V308, (CASE WHEN isnan(V309) THEN NULL ELSE V309 END) AS V309, (CASE WHEN isnan(V310) THEN NULL ELSE V310 END) AS V310, (CASE WHEN isnan(V311) THEN NULL ELSE V311 END) AS V311, (CASE WHEN isnan(V312) THEN NULL ELSE V312 END) AS V312, (CASE WHEN isnan(V313) THEN NULL ELSE V313 END) AS V313, (CASE WHEN isnan(V314) THEN NULL ELSE V314 END) AS V314, (CASE WHEN isnan(V315) THEN NULL ELSE V315 END) AS V315, (CASE WHEN isnan(V316) THEN NULL ELSE V316 END) AS V316, (CASE WHEN isnan(V317) THEN NULL ELSE V317 END) AS V317, (CASE WHEN isnan(V318) THEN NULL ELSE V318 END) AS V318, (CASE WHEN isnan(V319) THEN NULL ELSE V319 END) AS V319, (CASE WHEN isnan(V320) THEN NULL ELSE V320 END) AS V320, (CASE WHEN isnan(V321) THEN NULL ELSE V321 END) AS V321 FROM train_transaction),
s AS (SELECT 'TransactionID' AS feature, count(TransactionID) AS n, count(*) FILTER (WHERE TransactionID NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'isFraud' AS feature, count(isFraud) AS n, count(*) FILTER (WHERE isFraud NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'TransactionDT' AS feature, count(TransactionDT) AS n, count(*) FILTER (WHERE TransactionDT NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'TransactionAmt' AS feature, count(TransactionAmt) AS n, count(*) FILTER (WHERE TransactionAmt NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'card1' AS feature, count(card1) AS n, count(*) FILTER (WHERE card1 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'card2' AS feature, count(card2) AS n, count(*) FILTER (WHERE card2 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'card3' AS feature, count(card3) AS n, count(*) FILTER (WHERE card3 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'card5' AS feature, count(card5) AS n, count(*) FILTER (WHERE card5 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'addr1' AS feature, count(addr1) AS n, count(*) FILTER (WHERE addr1 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'addr2' AS feature, count(addr2) AS n, count(*) FILTER (WHERE addr2 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'dist1' AS feature, count(dist1) AS n, count(*) FILTER (WHERE dist1 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'dist2' AS feature, count(dist2) AS n, count(*) FILTER (WHERE dist2 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C1' AS feature, count(C1) AS n, count(*) FILTER (WHERE C1 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C2' AS feature, count(C2) AS n, count(*) FILTER (WHERE C2 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C3' AS feature, count(C3) AS n, count(*) FILTER (WHERE C3 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C4' AS feature, count(C4) AS n, count(*) FILTER (WHERE C4 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C5' AS feature, count(C5) AS n, count(*) FILTER (WHERE C5 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C6' AS feature, count(C6) AS n, count(*) FILTER (WHERE C6 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C7' AS feature, count(C7) AS n, count(*) FILTER (WHERE C7 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C8' AS feature, count(C8) AS n, count(*) FILTER (WHERE C8 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C9' AS feature, count(C9) AS n, count(*) FILTER (WHERE C9 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C10' AS feature, count(C10) AS n, count(*) FILTER (WHERE C10 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C11' AS feature, count(C11) AS n, count(*) FILTER (WHERE C11 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C12' AS feature, count(C12) AS n, count(*) FILTER (WHERE C12 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C13' AS feature, count(C13) AS n, count(*) FILTER (WHERE C13 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'C14' AS feature, count(C14) AS n, count(*) FILTER (WHERE C14 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D1' AS feature, count(D1) AS n, count(*) FILTER (WHERE D1 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D2' AS feature, count(D2) AS n, count(*) FILTER (WHERE D2 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D3' AS feature, count(D3) AS n, count(*) FILTER (WHERE D3 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D4' AS feature, count(D4) AS n, count(*) FILTER (WHERE D4 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D5' AS feature, count(D5) AS n, count(*) FILTER (WHERE D5 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D6' AS feature, count(D6) AS n, count(*) FILTER (WHERE D6 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D7' AS feature, count(D7) AS n, count(*) FILTER (WHERE D7 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D8' AS feature, count(D8) AS n, count(*) FILTER (WHERE D8 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D9' AS feature, count(D9) AS n, count(*) FILTER (WHERE D9 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D10' AS feature, count(D10) AS n, count(*) FILTER (WHERE D10 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D11' AS feature, count(D11) AS n, count(*) FILTER (WHERE D11 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D12' AS feature, count(D12) AS n, count(*) FILTER (WHERE D12 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D13' AS feature, count(D13) AS n, count(*) FILTER (WHERE D13 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D14' AS feature, count(D14) AS n, count(*) FILTER (WHERE D14 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'D15' AS feature, count(D15) AS n, count(*) FILTER (WHERE D15 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V1' AS feature, count(V1) AS n, count(*) FILTER (WHERE V1 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V2' AS feature, count(V2) AS n, count(*) FILTER (WHERE V2 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V3' AS feature, count(V3) AS n, count(*) FILTER (WHERE V3 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V4' AS feature, count(V4) AS n, count(*) FILTER (WHERE V4 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V5' AS feature, count(V5) AS n, count(*) FILTER (WHERE V5 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V6' AS feature, count(V6) AS n, count(*) FILTER (WHERE V6 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V7' AS feature, count(V7) AS n, count(*) FILTER (WHERE V7 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V8' AS feature, count(V8) AS n, count(*) FILTER (WHERE V8 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V9' AS feature, count(V9) AS n, count(*) FILTER (WHERE V9 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V10' AS feature, count(V10) AS n, count(*) FILTER (WHERE V10 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V11' AS feature, count(V11) AS n, count(*) FILTER (WHERE V11 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V12' AS feature, count(V12) AS n, count(*) FILTER (WHERE V12 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V13' AS feature, count(V13) AS n, count(*) FILTER (WHERE V13 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V14' AS feature, count(V14) AS n, count(*) FILTER (WHERE V14 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V15' AS feature, count(V15) AS n, count(*) FILTER (WHERE V15 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V16' AS feature, count(V16) AS n, count(*) FILTER (WHERE V16 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V17' AS feature, count(V17) AS n, count(*) FILTER (WHERE V17 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V18' AS feature, count(V18) AS n, count(*) FILTER (WHERE V18 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V19' AS feature, count(V19) AS n, count(*) FILTER (WHERE V19 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V20' AS feature, count(V20) AS n, count(*) FILTER (WHERE V20 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V21' AS feature, count(V21) AS n, count(*) FILTER (WHERE V21 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V22' AS feature, count(V22) AS n, count(*) FILTER (WHERE V22 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V23' AS feature, count(V23) AS n, count(*) FILTER (WHERE V23 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V24' AS feature, count(V24) AS n, count(*) FILTER (WHERE V24 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V25' AS feature, count(V25) AS n, count(*) FILTER (WHERE V25 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V26' AS feature, count(V26) AS n, count(*) FILTER (WHERE V26 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V27' AS feature, count(V27) AS n, count(*) FILTER (WHERE V27 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V28' AS feature, count(V28) AS n, count(*) FILTER (WHERE V28 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V29' AS feature, count(V29) AS n, count(*) FILTER (WHERE V29 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V30' AS feature, count(V30) AS n, count(*) FILTER (WHERE V30 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V31' AS feature, count(V31) AS n, count(*) FILTER (WHERE V31 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V32' AS feature, count(V32) AS n, count(*) FILTER (WHERE V32 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V33' AS feature, count(V33) AS n, count(*) FILTER (WHERE V33 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V34' AS feature, count(V34) AS n, count(*) FILTER (WHERE V34 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V35' AS feature, count(V35) AS n, count(*) FILTER (WHERE V35 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V36' AS feature, count(V36) AS n, count(*) FILTER (WHERE V36 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V37' AS feature, count(V37) AS n, count(*) FILTER (WHERE V37 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V38' AS feature, count(V38) AS n, count(*) FILTER (WHERE V38 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V39' AS feature, count(V39) AS n, count(*) FILTER (WHERE V39 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V40' AS feature, count(V40) AS n, count(*) FILTER (WHERE V40 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V96' AS feature, count(V96) AS n, count(*) FILTER (WHERE V96 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V97' AS feature, count(V97) AS n, count(*) FILTER (WHERE V97 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V98' AS feature, count(V98) AS n, count(*) FILTER (WHERE V98 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V99' AS feature, count(V99) AS n, count(*) FILTER (WHERE V99 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V100' AS feature, count(V100) AS n, count(*) FILTER (WHERE V100 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V101' AS feature, count(V101) AS n, count(*) FILTER (WHERE V101 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V102' AS feature, count(V102) AS n, count(*) FILTER (WHERE V102 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V103' AS feature, count(V103) AS n, count(*) FILTER (WHERE V103 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V104' AS feature, count(V104) AS n, count(*) FILTER (WHERE V104 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V105' AS feature, count(V105) AS n, count(*) FILTER (WHERE V105 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V106' AS feature, count(V106) AS n, count(*) FILTER (WHERE V106 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V107' AS feature, count(V107) AS n, count(*) FILTER (WHERE V107 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V108' AS feature, count(V108) AS n, count(*) FILTER (WHERE V108 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V109' AS feature, count(V109) AS n, count(*) FILTER (WHERE V109 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V110' AS feature, count(V110) AS n, count(*) FILTER (WHERE V110 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V111' AS feature, count(V111) AS n, count(*) FILTER (WHERE V111 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V112' AS feature, count(V112) AS n, count(*) FILTER (WHERE V112 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V113' AS feature, count(V113) AS n, count(*) FILTER (WHERE V113 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V114' AS feature, count(V114) AS n, count(*) FILTER (WHERE V114 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V115' AS feature, count(V115) AS n, count(*) FILTER (WHERE V115 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V116' AS feature, count(V116) AS n, count(*) FILTER (WHERE V116 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V117' AS feature, count(V117) AS n, count(*) FILTER (WHERE V117 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V118' AS feature, count(V118) AS n, count(*) FILTER (WHERE V118 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V119' AS feature, count(V119) AS n, count(*) FILTER (WHERE V119 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V120' AS feature, count(V120) AS n, count(*) FILTER (WHERE V120 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V121' AS feature, count(V121) AS n, count(*) FILTER (WHERE V121 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V122' AS feature, count(V122) AS n, count(*) FILTER (WHERE V122 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V123' AS feature, count(V123) AS n, count(*) FILTER (WHERE V123 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V124' AS feature, count(V124) AS n, count(*) FILTER (WHERE V124 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V125' AS feature, count(V125) AS n, count(*) FILTER (WHERE V125 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V126' AS feature, count(V126) AS n, count(*) FILTER (WHERE V126 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V127' AS feature, count(V127) AS n, count(*) FILTER (WHERE V127 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V128' AS feature, count(V128) AS n, count(*) FILTER (WHERE V128 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V129' AS feature, count(V129) AS n, count(*) FILTER (WHERE V129 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V130' AS feature, count(V130) AS n, count(*) FILTER (WHERE V130 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V131' AS feature, count(V131) AS n, count(*) FILTER (WHERE V131 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V132' AS feature, count(V132) AS n, count(*) FILTER (WHERE V132 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V133' AS feature, count(V133) AS n, count(*) FILTER (WHERE V133 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V134' AS feature, count(V134) AS n, count(*) FILTER (WHERE V134 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V135' AS feature, count(V135) AS n, count(*) FILTER (WHERE V135 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V136' AS feature, count(V136) AS n, count(*) FILTER (WHERE V136 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V137' AS feature, count(V137) AS n, count(*) FILTER (WHERE V137 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V279' AS feature, count(V279) AS n, count(*) FILTER (WHERE V279 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V280' AS feature, count(V280) AS n, count(*) FILTER (WHERE V280 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V281' AS feature, count(V281) AS n, count(*) FILTER (WHERE V281 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V282' AS feature, count(V282) AS n, count(*) FILTER (WHERE V282 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V283' AS feature, count(V283) AS n, count(*) FILTER (WHERE V283 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V284' AS feature, count(V284) AS n, count(*) FILTER (WHERE V284 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V285' AS feature, count(V285) AS n, count(*) FILTER (WHERE V285 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V286' AS feature, count(V286) AS n, count(*) FILTER (WHERE V286 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V287' AS feature, count(V287) AS n, count(*) FILTER (WHERE V287 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V288' AS feature, count(V288) AS n, count(*) FILTER (WHERE V288 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V289' AS feature, count(V289) AS n, count(*) FILTER (WHERE V289 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V290' AS feature, count(V290) AS n, count(*) FILTER (WHERE V290 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V291' AS feature, count(V291) AS n, count(*) FILTER (WHERE V291 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V292' AS feature, count(V292) AS n, count(*) FILTER (WHERE V292 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V293' AS feature, count(V293) AS n, count(*) FILTER (WHERE V293 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V294' AS feature, count(V294) AS n, count(*) FILTER (WHERE V294 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V295' AS feature, count(V295) AS n, count(*) FILTER (WHERE V295 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V296' AS feature, count(V296) AS n, count(*) FILTER (WHERE V296 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V297' AS feature, count(V297) AS n, count(*) FILTER (WHERE V297 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V298' AS feature, count(V298) AS n, count(*) FILTER (WHERE V298 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V299' AS feature, count(V299) AS n, count(*) FILTER (WHERE V299 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V300' AS feature, count(V300) AS n, count(*) FILTER (WHERE V300 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V301' AS feature, count(V301) AS n, count(*) FILTER (WHERE V301 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V302' AS feature, count(V302) AS n, count(*) FILTER (WHERE V302 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V303' AS feature, count(V303) AS n, count(*) FILTER (WHERE V303 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V304' AS feature, count(V304) AS n, count(*) FILTER (WHERE V304 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V305' AS feature, count(V305) AS n, count(*) FILTER (WHERE V305 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V306' AS feature, count(V306) AS n, count(*) FILTER (WHERE V306 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V307' AS feature, count(V307) AS n, count(*) FILTER (WHERE V307 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V308' AS feature, count(V308) AS n, count(*) FILTER (WHERE V308 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V309' AS feature, count(V309) AS n, count(*) FILTER (WHERE V309 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V310' AS feature, count(V310) AS n, count(*) FILTER (WHERE V310 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V311' AS feature, count(V311) AS n, count(*) FILTER (WHERE V311 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V312' AS feature, count(V312) AS n, count(*) FILTER (WHERE V312 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V313' AS feature, count(V313) AS n, count(*) FILTER (WHERE V313 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V314' AS feature, count(V314) AS n, count(*) FILTER (WHERE V314 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V315' AS feature, count(V315) AS n, count(*) FILTER (WHERE V315 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V316' AS feature, count(V316) AS n, count(*) FILTER (WHERE V316 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V317' AS feature, count(V317) AS n, count(*) FILTER (WHERE V317 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V318' AS feature, count(V318) AS n, count(*) FILTER (WHERE V318 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V319' AS feature, count(V319) AS n, count(*) FILTER (WHERE V319 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V320' AS feature, count(V320) AS n, count(*) FILTER (WHERE V320 NOT IN (0, 1)) AS o FROM t
  UNION ALL SELECT 'V321' AS feature, count(V321) AS n, count(*) FILTER (WHERE V321 NOT IN (0, 1)) AS o FROM t)
SELECT feature FROM s WHERE n > 0 AND o = 0
