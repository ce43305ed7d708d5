-- Narrowest integer type for each bigint column's range.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, isFraud AS isFraud, TransactionDT AS TransactionDT, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, ProductCD AS ProductCD, card1 AS card1, (CASE WHEN isnan(card2) THEN NULL ELSE card2 END) AS card2, (CASE WHEN isnan(card3) THEN NULL ELSE card3 END) AS card3, card4 AS card4, (CASE WHEN isnan(card5) THEN NULL ELSE card5 END) AS card5, card6 AS card6, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1, (CASE WHEN isnan(addr2) THEN NULL ELSE addr2 END) AS addr2, (CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END) AS dist1, (CASE WHEN isnan(dist2) THEN NULL ELSE dist2 END) AS dist2, P_emaildomain AS P_emaildomain, R_emaildomain AS R_emaildomain, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(C2) THEN NULL ELSE C2 END) AS C2, (CASE WHEN isnan(C3) THEN NULL ELSE C3 END) AS C3, (CASE WHEN isnan(C4) THEN NULL ELSE C4 END) AS C4, (CASE WHEN isnan(C5) THEN NULL ELSE C5 END) AS C5, (CASE WHEN isnan(C6) THEN NULL ELSE C6 END) AS C6, (CASE WHEN isnan(C7) THEN NULL ELSE C7 END) AS C7, (CASE WHEN isnan(C8) THEN NULL ELSE C8 END) AS C8, (CASE WHEN isnan(C9) THEN NULL ELSE C9 END) AS C9, (CASE WHEN isnan(C10) THEN NULL ELSE C10 END) AS C10, (CASE WHEN isnan(C11) THEN NULL ELSE C11 END) AS C11, (CASE WHEN isnan(C12) THEN NULL ELSE C12 END) AS C12, (CASE WHEN isnan(C13) THEN NULL ELSE C13 END) AS C13, (CASE WHEN isnan(C14) THEN NULL ELSE C14 END) AS C14, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1, (CASE WHEN isnan(D2) THEN NULL ELSE D2 END) AS D2, (CASE WHEN isnan(D3) THEN NULL ELSE D3 END) AS D3, (CASE WHEN isnan(D4) THEN NULL ELSE D4 END) AS D4, (CASE WHEN isnan(D5) THEN NULL ELSE D5 END) AS D5, (CASE WHEN isnan(D6) THEN NULL ELSE D6 END) AS D6, (CASE WHEN isnan(D7) THEN NULL ELSE D7 END) AS D7, (CASE WHEN isnan(D8) THEN NULL ELSE D8 END) AS D8, (CASE WHEN isnan(D9) THEN NULL ELSE D9 END) AS D9, (CASE WHEN isnan(D10) THEN NULL ELSE D10 END) AS D10, (CASE WHEN isnan(D11) THEN NULL ELSE D11 END) AS D11, (CASE WHEN isnan(D12) THEN NULL ELSE D12 END) AS D12, (CASE WHEN isnan(D13) THEN NULL ELSE D13 END) AS D13, (CASE WHEN isnan(D14) THEN NULL ELSE D14 END) AS D14, (CASE WHEN isnan(D15) THEN NULL ELSE D15 END) AS D15, M1 AS M1, M2 AS M2, M3 AS M3, M4 AS M4, M5 AS M5, M6 AS M6, M7 AS M7, M8 AS M8, M9 AS M9, (CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS V1, (CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS V2, (CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS V3, (CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS V4, (CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS V5, (CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS V6, (CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS V7, (CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS V8, (CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS V9, (CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS V10, (CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS V11, (CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS V12, (CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS V13, (CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS V14, (CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS V15, (CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS V16, (CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS V17, (CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS V18, (CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS V19, (CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS V20, (CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS V21, (CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS V22, (CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS V23, (CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS V24, (CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS V25, (CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS V26, (CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS V27, (CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS V28, (CASE WHEN isnan(V29) THEN NULL ELSE V29 END) AS V29, (CASE WHEN isnan(V30) THEN NULL ELSE V30 END) AS V30, (CASE WHEN isnan(V31) THEN NULL ELSE V31 END) AS V31, (CASE WHEN isnan(V32) THEN NULL ELSE V32 END) AS V32, (CASE WHEN isnan(V33) THEN NULL ELSE V33 END) AS V33, (CASE WHEN isnan(V34) THEN NULL ELSE V34 END) AS V34, (CASE WHEN isnan(V35) THEN NULL ELSE V35 END) AS V35, (CASE WHEN isnan(V36) THEN NULL ELSE V36 END) AS V36, (CASE WHEN isnan(V37) THEN NULL ELSE V37 END) AS V37, (CASE WHEN isnan(V38) THEN NULL ELSE V38 END) AS V38, (CASE WHEN isnan(V39) THEN NULL ELSE V39 END) AS V39, (CASE WHEN isnan(V40) THEN NULL ELSE V40 END) AS V40, (CASE WHEN isnan(V96) THEN NULL ELSE V96 END) AS V96, (CASE WHEN isnan(V97) THEN NULL ELSE V97 END) AS V97, (CASE WHEN isnan(V98) THEN NULL ELSE V98 END) AS V98, (CASE WHEN isnan(V99) THEN NULL ELSE V99 END) AS V99, (CASE WHEN isnan(V100) THEN NULL ELSE V100 END) AS V100, (CASE WHEN isnan(V101) THEN NULL ELSE V101 END) AS V101, (CASE WHEN isnan(V102) THEN NULL ELSE V102 END) AS V102, (CASE WHEN isnan(V103) THEN NULL ELSE V103 END) AS V103, (CASE WHEN isnan(V104) THEN NULL ELSE V104 END) AS V104, (CASE WHEN isnan(V105) THEN NULL ELSE V105 END) AS V105, (CASE WHEN isnan(V106) THEN NULL ELSE V106 END) AS V106, (CASE WHEN isnan(V107) THEN NULL ELSE V107 END) AS V107, (CASE WHEN isnan(V108) THEN NULL ELSE V108 END) AS V108, (CASE WHEN isnan(V109) THEN NULL ELSE V109 END) AS V109, (CASE WHEN isnan(V110) THEN NULL ELSE V110 END) AS V110, (CASE WHEN isnan(V111) THEN NULL ELSE V111 END) AS V111, (CASE WHEN isnan(V112) THEN NULL ELSE V112 END) AS V112, (CASE WHEN isnan(V113) THEN NULL ELSE V113 END) AS V113, (CASE WHEN isnan(V114) THEN NULL ELSE V114 END) AS V114, (CASE WHEN isnan(V115) THEN NULL ELSE V115 END) AS V115, (CASE WHEN isnan(V116) THEN NULL ELSE V116 END) AS V116, (CASE WHEN isnan(V117) THEN NULL ELSE V117 END) AS V117, (CASE WHEN isnan(V118) THEN NULL ELSE V118 END) AS V118, (CASE WHEN isnan(V119) THEN NULL ELSE V119 END) AS V119, (CASE WHEN isnan(V120) THEN NULL ELSE V120 END) AS V120, (CASE WHEN isnan(V121) THEN NULL ELSE V121 END) AS V121, (CASE WHEN isnan(V122) THEN NULL ELSE V122 END) AS V122, (CASE WHEN isnan(V123) THEN NULL ELSE V123 END) AS V123, (CASE WHEN isnan(V124) THEN NULL ELSE V124 END) AS V124, (CASE WHEN isnan(V125) THEN NULL ELSE V125 END) AS V125, (CASE WHEN isnan(V126) THEN NULL ELSE V126 END) AS V126, (CASE WHEN isnan(V127) THEN NULL ELSE V127 END) AS V127, (CASE WHEN isnan(V128) THEN NULL ELSE V128 END) AS V128, (CASE WHEN isnan(V129) THEN NULL ELSE V129 END) AS V129, (CASE WHEN isnan(V130) THEN NULL ELSE V130 END) AS V130, (CASE WHEN isnan(V131) THEN NULL ELSE V131 END) AS V131, (CASE WHEN isnan(V132) THEN NULL ELSE V132 END) AS V132, (CASE WHEN isnan(V133) THEN NULL ELSE V133 END) AS V133, (CASE WHEN isnan(V134) THEN NULL ELSE V134 END) AS V134, (CASE WHEN isnan(V135) THEN NULL ELSE V135 END) AS V135, (CASE WHEN isnan(V136) THEN NULL ELSE V136 END) AS V136, (CASE WHEN isnan(V137) THEN NULL ELSE V137 END) AS V137, (CASE WHEN isnan(V279) THEN NULL ELSE V279 END) AS V279, (CASE WHEN isnan(V280) THEN NULL ELSE V280 END) AS V280, (CASE WHEN isnan(V281) THEN NULL ELSE V281 END) AS V281, (CASE WHEN isnan(V282) THEN NULL ELSE V282 END) AS V282, (CASE WHEN isnan(V283) THEN NULL ELSE V283 END) AS V283, (CASE WHEN isnan(V284) THEN NULL ELSE V284 END) AS V284, (CASE WHEN isnan(V285) THEN NULL ELSE V285 END) AS V285, (CASE WHEN isnan(V286) THEN NULL ELSE V286 END) AS V286, (CASE WHEN isnan(V287) THEN NULL ELSE V287 END) AS V287, (CASE WHEN isnan(V288) THEN NULL ELSE V288 END) AS V288, (CASE WHEN isnan(V289) THEN NULL ELSE V289 END) AS V289, (CASE WHEN isnan(V290) THEN NULL ELSE V290 END) AS V290, (CASE WHEN isnan(V291) THEN NULL ELSE V291 END) AS V291, (CASE WHEN isnan(V292) THEN NULL ELSE V292 END) AS V292, (CASE WHEN isnan(V293) THEN NULL ELSE V293 END) AS V293, (CASE WHEN isnan(V294) THEN NULL ELSE V294 END) AS V294, (CASE WHEN isnan(V295) THEN NULL ELSE V295 END) AS V295, (CASE WHEN isnan(V296) THEN NULL ELSE V296 END) AS V296, (CASE WHEN isnan(V297) THEN NULL ELSE V297 END) AS V297, (CASE WHEN isnan(V298) THEN NULL ELSE V298 END) AS V298, (CASE WHEN isnan(V299) THEN NULL ELSE V299 END) AS V299, (CASE WHEN isnan(V300) THEN NULL ELSE V300 END) AS V300, (CASE WHEN isnan(V301) THEN NULL ELSE V301 END) AS V301, (CASE WHEN isnan(V302) THEN NULL ELSE V302 END) AS V302, (CASE WHEN isnan(V303) THEN NULL ELSE V303 END) AS V303, (CASE WHEN isnan(V304) THEN NULL ELSE V304 END) AS V304, (CASE WHEN isnan(V305) THEN NULL ELSE V305 END) AS V305, (CASE WHEN isnan(V306) THEN NULL ELSE V306 END) AS V306, (CASE WHEN isnan(V307) THEN NULL ELSE V307 END) AS V307, (CASE WHEN isnan(V308) THEN NULL ELSE V308 END) AS V308, (CASE WHEN isnan(V309) THEN NULL ELSE V309 END) AS V309, (CASE WHEN isnan(V310) THEN NULL ELSE V310 END) AS V310, (CASE WHEN isnan(V311) THEN NULL ELSE V311 END) AS V311, (CASE WHEN isnan(V312) THEN NULL ELSE V312 END) AS V312, (CASE WHEN isnan(V313) THEN NULL ELSE V313 END) AS V313, (CASE WHEN isnan(V314) THEN NULL ELSE V314 END) AS V314, (CASE WHEN isnan(V315) THEN NULL ELSE V315 END) AS V315, (CASE WHEN isnan(V316) THEN NULL ELSE V316 END) AS V316, (CASE WHEN isnan(V317) THEN NULL ELSE V317 END) AS V317, (CASE WHEN isnan(V318) THEN NULL ELSE V318 END) AS V318, (CASE WHEN isnan(V319) THEN NULL ELSE V319 END) AS V319, (CASE WHEN isnan(V320) THEN NULL ELSE V320 END) AS V320, (CASE WHEN isnan(V321) THEN NULL ELSE V321 END) AS V321 FROM train_transaction),
s AS (SELECT 'TransactionID' AS feature, 'bigint' AS source_type, min(TransactionID)::DOUBLE AS min_value, max(TransactionID)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'isFraud' AS feature, 'bigint' AS source_type, min(isFraud)::DOUBLE AS min_value, max(isFraud)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'TransactionDT' AS feature, 'bigint' AS source_type, min(TransactionDT)::DOUBLE AS min_value, max(TransactionDT)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'TransactionAmt' AS feature, 'double' AS source_type, min(TransactionAmt)::DOUBLE AS min_value, max(TransactionAmt)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'card1' AS feature, 'bigint' AS source_type, min(card1)::DOUBLE AS min_value, max(card1)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'card2' AS feature, 'double' AS source_type, min(card2)::DOUBLE AS min_value, max(card2)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'card3' AS feature, 'double' AS source_type, min(card3)::DOUBLE AS min_value, max(card3)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'card5' AS feature, 'double' AS source_type, min(card5)::DOUBLE AS min_value, max(card5)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'addr1' AS feature, 'double' AS source_type, min(addr1)::DOUBLE AS min_value, max(addr1)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'addr2' AS feature, 'double' AS source_type, min(addr2)::DOUBLE AS min_value, max(addr2)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'dist1' AS feature, 'double' AS source_type, min(dist1)::DOUBLE AS min_value, max(dist1)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'dist2' AS feature, 'double' AS source_type, min(dist2)::DOUBLE AS min_value, max(dist2)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C1' AS feature, 'double' AS source_type, min(C1)::DOUBLE AS min_value, max(C1)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C2' AS feature, 'double' AS source_type, min(C2)::DOUBLE AS min_value, max(C2)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C3' AS feature, 'double' AS source_type, min(C3)::DOUBLE AS min_value, max(C3)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C4' AS feature, 'double' AS source_type, min(C4)::DOUBLE AS min_value, max(C4)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C5' AS feature, 'double' AS source_type, min(C5)::DOUBLE AS min_value, max(C5)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C6' AS feature, 'double' AS source_type, min(C6)::DOUBLE AS min_value, max(C6)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C7' AS feature, 'double' AS source_type, min(C7)::DOUBLE AS min_value, max(C7)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C8' AS feature, 'double' AS source_type, min(C8)::DOUBLE AS min_value, max(C8)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C9' AS feature, 'double' AS source_type, min(C9)::DOUBLE AS min_value, max(C9)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C10' AS feature, 'double' AS source_type, min(C10)::DOUBLE AS min_value, max(C10)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C11' AS feature, 'double' AS source_type, min(C11)::DOUBLE AS min_value, max(C11)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C12' AS feature, 'double' AS source_type, min(C12)::DOUBLE AS min_value, max(C12)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C13' AS feature, 'double' AS source_type, min(C13)::DOUBLE AS min_value, max(C13)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'C14' AS feature, 'double' AS source_type, min(C14)::DOUBLE AS min_value, max(C14)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D1' AS feature, 'double' AS source_type, min(D1)::DOUBLE AS min_value, max(D1)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D2' AS feature, 'double' AS source_type, min(D2)::DOUBLE AS min_value, max(D2)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D3' AS feature, 'double' AS source_type, min(D3)::DOUBLE AS min_value, max(D3)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D4' AS feature, 'double' AS source_type, min(D4)::DOUBLE AS min_value, max(D4)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D5' AS feature, 'double' AS source_type, min(D5)::DOUBLE AS min_value, max(D5)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D6' AS feature, 'double' AS source_type, min(D6)::DOUBLE AS min_value, max(D6)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D7' AS feature, 'double' AS source_type, min(D7)::DOUBLE AS min_value, max(D7)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D8' AS feature, 'double' AS source_type, min(D8)::DOUBLE AS min_value, max(D8)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D9' AS feature, 'double' AS source_type, min(D9)::DOUBLE AS min_value, max(D9)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D10' AS feature, 'double' AS source_type, min(D10)::DOUBLE AS min_value, max(D10)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D11' AS feature, 'double' AS source_type, min(D11)::DOUBLE AS min_value, max(D11)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D12' AS feature, 'double' AS source_type, min(D12)::DOUBLE AS min_value, max(D12)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D13' AS feature, 'double' AS source_type, min(D13)::DOUBLE AS min_value, max(D13)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D14' AS feature, 'double' AS source_type, min(D14)::DOUBLE AS min_value, max(D14)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'D15' AS feature, 'double' AS source_type, min(D15)::DOUBLE AS min_value, max(D15)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V1' AS feature, 'double' AS source_type, min(V1)::DOUBLE AS min_value, max(V1)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V2' AS feature, 'double' AS source_type, min(V2)::DOUBLE AS min_value, max(V2)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V3' AS feature, 'double' AS source_type, min(V3)::DOUBLE AS min_value, max(V3)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V4' AS feature, 'double' AS source_type, min(V4)::DOUBLE AS min_value, max(V4)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V5' AS feature, 'double' AS source_type, min(V5)::DOUBLE AS min_value, max(V5)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V6' AS feature, 'double' AS source_type, min(V6)::DOUBLE AS min_value, max(V6)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V7' AS feature, 'double' AS source_type, min(V7)::DOUBLE AS min_value, max(V7)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V8' AS feature, 'double' AS source_type, min(V8)::DOUBLE AS min_value, max(V8)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V9' AS feature, 'double' AS source_type, min(V9)::DOUBLE AS min_value, max(V9)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V10' AS feature, 'double' AS source_type, min(V10)::DOUBLE AS min_value, max(V10)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V11' AS feature, 'double' AS source_type, min(V11)::DOUBLE AS min_value, max(V11)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V12' AS feature, 'double' AS source_type, min(V12)::DOUBLE AS min_value, max(V12)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V13' AS feature, 'double' AS source_type, min(V13)::DOUBLE AS min_value, max(V13)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V14' AS feature, 'double' AS source_type, min(V14)::DOUBLE AS min_value, max(V14)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V15' AS feature, 'double' AS source_type, min(V15)::DOUBLE AS min_value, max(V15)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V16' AS feature, 'double' AS source_type, min(V16)::DOUBLE AS min_value, max(V16)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V17' AS feature, 'double' AS source_type, min(V17)::DOUBLE AS min_value, max(V17)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V18' AS feature, 'double' AS source_type, min(V18)::DOUBLE AS min_value, max(V18)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V19' AS feature, 'double' AS source_type, min(V19)::DOUBLE AS min_value, max(V19)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V20' AS feature, 'double' AS source_type, min(V20)::DOUBLE AS min_value, max(V20)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V21' AS feature, 'double' AS source_type, min(V21)::DOUBLE AS min_value, max(V21)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V22' AS feature, 'double' AS source_type, min(V22)::DOUBLE AS min_value, max(V22)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V23' AS feature, 'double' AS source_type, min(V23)::DOUBLE AS min_value, max(V23)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V24' AS feature, 'double' AS source_type, min(V24)::DOUBLE AS min_value, max(V24)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V25' AS feature, 'double' AS source_type, min(V25)::DOUBLE AS min_value, max(V25)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V26' AS feature, 'double' AS source_type, min(V26)::DOUBLE AS min_value, max(V26)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V27' AS feature, 'double' AS source_type, min(V27)::DOUBLE AS min_value, max(V27)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V28' AS feature, 'double' AS source_type, min(V28)::DOUBLE AS min_value, max(V28)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V29' AS feature, 'double' AS source_type, min(V29)::DOUBLE AS min_value, max(V29)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V30' AS feature, 'double' AS source_type, min(V30)::DOUBLE AS min_value, max(V30)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V31' AS feature, 'double' AS source_type, min(V31)::DOUBLE AS min_value, max(V31)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V32' AS feature, 'double' AS source_type, min(V32)::DOUBLE AS min_value, max(V32)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V33' AS feature, 'double' AS source_type, min(V33)::DOUBLE AS min_value, max(V33)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V34' AS feature, 'double' AS source_type, min(V34)::DOUBLE AS min_value, max(V34)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V35' AS feature, 'double' AS source_type, min(V35)::DOUBLE AS min_value, max(V35)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V36' AS feature, 'double' AS source_type, min(V36)::DOUBLE AS min_value, max(V36)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V37' AS feature, 'double' AS source_type, min(V37)::DOUBLE AS min_value, max(V37)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V38' AS feature, 'double' AS source_type, min(V38)::DOUBLE AS min_value, max(V38)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V39' AS feature, 'double' AS source_type, min(V39)::DOUBLE AS min_value, max(V39)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V40' AS feature, 'double' AS source_type, min(V40)::DOUBLE AS min_value, max(V40)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V96' AS feature, 'double' AS source_type, min(V96)::DOUBLE AS min_value, max(V96)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V97' AS feature, 'double' AS source_type, min(V97)::DOUBLE AS min_value, max(V97)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V98' AS feature, 'double' AS source_type, min(V98)::DOUBLE AS min_value, max(V98)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V99' AS feature, 'double' AS source_type, min(V99)::DOUBLE AS min_value, max(V99)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V100' AS feature, 'double' AS source_type, min(V100)::DOUBLE AS min_value, max(V100)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V101' AS feature, 'double' AS source_type, min(V101)::DOUBLE AS min_value, max(V101)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V102' AS feature, 'double' AS source_type, min(V102)::DOUBLE AS min_value, max(V102)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V103' AS feature, 'double' AS source_type, min(V103)::DOUBLE AS min_value, max(V103)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V104' AS feature, 'double' AS source_type, min(V104)::DOUBLE AS min_value, max(V104)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V105' AS feature, 'double' AS source_type, min(V105)::DOUBLE AS min_value, max(V105)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V106' AS feature, 'double' AS source_type, min(V106)::DOUBLE AS min_value, max(V106)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V107' AS feature, 'double' AS source_type, min(V107)::DOUBLE AS min_value, max(V107)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V108' AS feature, 'double' AS source_type, min(V108)::DOUBLE AS min_value, max(V108)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V109' AS feature, 'double' AS source_type, min(V109)::DOUBLE AS min_value, max(V109)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V110' AS feature, 'double' AS source_type, min(V110)::DOUBLE AS min_value, max(V110)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V111' AS feature, 'double' AS source_type, min(V111)::DOUBLE AS min_value, max(V111)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V112' AS feature, 'double' AS source_type, min(V112)::DOUBLE AS min_value, max(V112)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V113' AS feature, 'double' AS source_type, min(V113)::DOUBLE AS min_value, max(V113)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V114' AS feature, 'double' AS source_type, min(V114)::DOUBLE AS min_value, max(V114)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V115' AS feature, 'double' AS source_type, min(V115)::DOUBLE AS min_value, max(V115)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V116' AS feature, 'double' AS source_type, min(V116)::DOUBLE AS min_value, max(V116)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V117' AS feature, 'double' AS source_type, min(V117)::DOUBLE AS min_value, max(V117)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V118' AS feature, 'double' AS source_type, min(V118)::DOUBLE AS min_value, max(V118)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V119' AS feature, 'double' AS source_type, min(V119)::DOUBLE AS min_value, max(V119)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V120' AS feature, 'double' AS source_type, min(V120)::DOUBLE AS min_value, max(V120)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V121' AS feature, 'double' AS source_type, min(V121)::DOUBLE AS min_value, max(V121)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V122' AS feature, 'double' AS source_type, min(V122)::DOUBLE AS min_value, max(V122)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V123' AS feature, 'double' AS source_type, min(V123)::DOUBLE AS min_value, max(V123)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V124' AS feature, 'double' AS source_type, min(V124)::DOUBLE AS min_value, max(V124)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V125' AS feature, 'double' AS source_type, min(V125)::DOUBLE AS min_value, max(V125)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V126' AS feature, 'double' AS source_type, min(V126)::DOUBLE AS min_value, max(V126)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V127' AS feature, 'double' AS source_type, min(V127)::DOUBLE AS min_value, max(V127)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V128' AS feature, 'double' AS source_type, min(V128)::DOUBLE AS min_value, max(V128)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V129' AS feature, 'double' AS source_type, min(V129)::DOUBLE AS min_value, max(V129)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V130' AS feature, 'double' AS source_type, min(V130)::DOUBLE AS min_value, max(V130)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V131' AS feature, 'double' AS source_type, min(V131)::DOUBLE AS min_value, max(V131)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V132' AS feature, 'double' AS source_type, min(V132)::DOUBLE AS min_value, max(V132)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V133' AS feature, 'double' AS source_type, min(V133)::DOUBLE AS min_value, max(V133)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V134' AS feature, 'double' AS source_type, min(V134)::DOUBLE AS min_value, max(V134)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V135' AS feature, 'double' AS source_type, min(V135)::DOUBLE AS min_value, max(V135)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V136' AS feature, 'double' AS source_type, min(V136)::DOUBLE AS min_value, max(V136)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V137' AS feature, 'double' AS source_type, min(V137)::DOUBLE AS min_value, max(V137)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V279' AS feature, 'double' AS source_type, min(V279)::DOUBLE AS min_value, max(V279)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V280' AS feature, 'double' AS source_type, min(V280)::DOUBLE AS min_value, max(V280)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V281' AS feature, 'double' AS source_type, min(V281)::DOUBLE AS min_value, max(V281)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V282' AS feature, 'double' AS source_type, min(V282)::DOUBLE AS min_value, max(V282)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V283' AS feature, 'double' AS source_type, min(V283)::DOUBLE AS min_value, max(V283)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V284' AS feature, 'double' AS source_type, min(V284)::DOUBLE AS min_value, max(V284)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V285' AS feature, 'double' AS source_type, min(V285)::DOUBLE AS min_value, max(V285)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V286' AS feature, 'double' AS source_type, min(V286)::DOUBLE AS min_value, max(V286)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V287' AS feature, 'double' AS source_type, min(V287)::DOUBLE AS min_value, max(V287)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V288' AS feature, 'double' AS source_type, min(V288)::DOUBLE AS min_value, max(V288)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V289' AS feature, 'double' AS source_type, min(V289)::DOUBLE AS min_value, max(V289)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V290' AS feature, 'double' AS source_type, min(V290)::DOUBLE AS min_value, max(V290)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V291' AS feature, 'double' AS source_type, min(V291)::DOUBLE AS min_value, max(V291)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V292' AS feature, 'double' AS source_type, min(V292)::DOUBLE AS min_value, max(V292)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V293' AS feature, 'double' AS source_type, min(V293)::DOUBLE AS min_value, max(V293)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V294' AS feature, 'double' AS source_type, min(V294)::DOUBLE AS min_value, max(V294)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V295' AS feature, 'double' AS source_type, min(V295)::DOUBLE AS min_value, max(V295)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V296' AS feature, 'double' AS source_type, min(V296)::DOUBLE AS min_value, max(V296)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V297' AS feature, 'double' AS source_type, min(V297)::DOUBLE AS min_value, max(V297)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V298' AS feature, 'double' AS source_type, min(V298)::DOUBLE AS min_value, max(V298)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V299' AS feature, 'double' AS source_type, min(V299)::DOUBLE AS min_value, max(V299)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V300' AS feature, 'double' AS source_type, min(V300)::DOUBLE AS min_value, max(V300)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V301' AS feature, 'double' AS source_type, min(V301)::DOUBLE AS min_value, max(V301)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V302' AS feature, 'double' AS source_type, min(V302)::DOUBLE AS min_value, max(V302)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V303' AS feature, 'double' AS source_type, min(V303)::DOUBLE AS min_value, max(V303)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V304' AS feature, 'double' AS source_type, min(V304)::DOUBLE AS min_value, max(V304)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V305' AS feature, 'double' AS source_type, min(V305)::DOUBLE AS min_value, max(V305)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V306' AS feature, 'double' AS source_type, min(V306)::DOUBLE AS min_value, max(V306)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V307' AS feature, 'double' AS source_type, min(V307)::DOUBLE AS min_value, max(V307)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V308' AS feature, 'double' AS source_type, min(V308)::DOUBLE AS min_value, max(V308)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V309' AS feature, 'double' AS source_type, min(V309)::DOUBLE AS min_value, max(V309)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V310' AS feature, 'double' AS source_type, min(V310)::DOUBLE AS min_value, max(V310)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V311' AS feature, 'double' AS source_type, min(V311)::DOUBLE AS min_value, max(V311)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V312' AS feature, 'double' AS source_type, min(V312)::DOUBLE AS min_value, max(V312)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V313' AS feature, 'double' AS source_type, min(V313)::DOUBLE AS min_value, max(V313)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V314' AS feature, 'double' AS source_type, min(V314)::DOUBLE AS min_value, max(V314)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V315' AS feature, 'double' AS source_type, min(V315)::DOUBLE AS min_value, max(V315)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V316' AS feature, 'double' AS source_type, min(V316)::DOUBLE AS min_value, max(V316)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V317' AS feature, 'double' AS source_type, min(V317)::DOUBLE AS min_value, max(V317)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V318' AS feature, 'double' AS source_type, min(V318)::DOUBLE AS min_value, max(V318)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V319' AS feature, 'double' AS source_type, min(V319)::DOUBLE AS min_value, max(V319)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V320' AS feature, 'double' AS source_type, min(V320)::DOUBLE AS min_value, max(V320)::DOUBLE AS max_value FROM t
  UNION ALL SELECT 'V321' AS feature, 'double' AS source_type, min(V321)::DOUBLE AS min_value, max(V321)::DOUBLE AS max_value FROM t)
SELECT *, CASE WHEN source_type = 'double' THEN 'double' WHEN min_value IS NULL THEN 'bigint'
  WHEN min_value > -128 AND max_value < 127 THEN 'tinyint' WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
  WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int' ELSE 'bigint' END AS target_type FROM s
