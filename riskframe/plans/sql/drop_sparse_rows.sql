-- Train rows with at least 120 present values.
WITH t AS (SELECT DISTINCT TransactionID AS TransactionID, isFraud AS isFraud, TransactionDT AS TransactionDT, (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END) AS TransactionAmt, ProductCD AS ProductCD, card1 AS card1, (CASE WHEN isnan(card2) THEN NULL ELSE card2 END) AS card2, (CASE WHEN isnan(card3) THEN NULL ELSE card3 END) AS card3, card4 AS card4, (CASE WHEN isnan(card5) THEN NULL ELSE card5 END) AS card5, card6 AS card6, (CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END) AS addr1, (CASE WHEN isnan(addr2) THEN NULL ELSE addr2 END) AS addr2, (CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END) AS dist1, (CASE WHEN isnan(dist2) THEN NULL ELSE dist2 END) AS dist2, P_emaildomain AS P_emaildomain, R_emaildomain AS R_emaildomain, (CASE WHEN isnan(C1) THEN NULL ELSE C1 END) AS C1, (CASE WHEN isnan(C2) THEN NULL ELSE C2 END) AS C2, (CASE WHEN isnan(C3) THEN NULL ELSE C3 END) AS C3, (CASE WHEN isnan(C4) THEN NULL ELSE C4 END) AS C4, (CASE WHEN isnan(C5) THEN NULL ELSE C5 END) AS C5, (CASE WHEN isnan(C6) THEN NULL ELSE C6 END) AS C6, (CASE WHEN isnan(C7) THEN NULL ELSE C7 END) AS C7, (CASE WHEN isnan(C8) THEN NULL ELSE C8 END) AS C8, (CASE WHEN isnan(C9) THEN NULL ELSE C9 END) AS C9, (CASE WHEN isnan(C10) THEN NULL ELSE C10 END) AS C10, (CASE WHEN isnan(C11) THEN NULL ELSE C11 END) AS C11, (CASE WHEN isnan(C12) THEN NULL ELSE C12 END) AS C12, (CASE WHEN isnan(C13) THEN NULL ELSE C13 END) AS C13, (CASE WHEN isnan(C14) THEN NULL ELSE C14 END) AS C14, (CASE WHEN isnan(D1) THEN NULL ELSE D1 END) AS D1, (CASE WHEN isnan(D2) THEN NULL ELSE D2 END) AS D2, (CASE WHEN isnan(D3) THEN NULL ELSE D3 END) AS D3, (CASE WHEN isnan(D4) THEN NULL ELSE D4 END) AS D4, (CASE WHEN isnan(D5) THEN NULL ELSE D5 END) AS D5, (CASE WHEN isnan(D6) THEN NULL ELSE D6 END) AS D6, (CASE WHEN isnan(D7) THEN NULL ELSE D7 END) AS D7, (CASE WHEN isnan(D8) THEN NULL ELSE D8 END) AS D8, (CASE WHEN isnan(D9) THEN NULL ELSE D9 END) AS D9, (CASE WHEN isnan(D10) THEN NULL ELSE D10 END) AS D10, (CASE WHEN isnan(D11) THEN NULL ELSE D11 END) AS D11, (CASE WHEN isnan(D12) THEN NULL ELSE D12 END) AS D12, (CASE WHEN isnan(D13) THEN NULL ELSE D13 END) AS D13, (CASE WHEN isnan(D14) THEN NULL ELSE D14 END) AS D14, (CASE WHEN isnan(D15) THEN NULL ELSE D15 END) AS D15, M1 AS M1, M2 AS M2, M3 AS M3, M4 AS M4, M5 AS M5, M6 AS M6, M7 AS M7, M8 AS M8, M9 AS M9, (CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS V1, (CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS V2, (CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS V3, (CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS V4, (CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS V5, (CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS V6, (CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS V7, (CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS V8, (CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS V9, (CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS V10, (CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS V11, (CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS V12, (CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS V13, (CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS V14, (CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS V15, (CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS V16, (CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS V17, (CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS V18, (CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS V19, (CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS V20, (CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS V21, (CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS V22, (CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS V23, (CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS V24, (CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS V25, (CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS V26, (CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS V27, (CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS V28, (CASE WHEN isnan(V29) THEN NULL ELSE V29 END) AS V29, (CASE WHEN isnan(V30) THEN NULL ELSE V30 END) AS V30, (CASE WHEN isnan(V31) THEN NULL ELSE V31 END) AS V31, (CASE WHEN isnan(V32) THEN NULL ELSE V32 END) AS V32, (CASE WHEN isnan(V33) THEN NULL ELSE V33 END) AS V33, (CASE WHEN isnan(V34) THEN NULL ELSE V34 END) AS V34, (CASE WHEN isnan(V35) THEN NULL ELSE V35 END) AS V35, (CASE WHEN isnan(V36) THEN NULL ELSE V36 END) AS V36, (CASE WHEN isnan(V37) THEN NULL ELSE V37 END) AS V37, (CASE WHEN isnan(V38) THEN NULL ELSE V38 END) AS V38, (CASE WHEN isnan(V39) THEN NULL ELSE V39 END) AS V39, (CASE WHEN isnan(V40) THEN NULL ELSE V40 END) AS V40, (CASE WHEN isnan(V96) THEN NULL ELSE V96 END) AS V96, (CASE WHEN isnan(V97) THEN NULL ELSE V97 END) AS V97, (CASE WHEN isnan(V98) THEN NULL ELSE V98 END) AS V98, (CASE WHEN isnan(V99) THEN NULL ELSE V99 END) AS V99, (CASE WHEN isnan(V100) THEN NULL ELSE V100 END) AS V100, (CASE WHEN isnan(V101) THEN NULL ELSE V101 END) AS V101, (CASE WHEN isnan(V102) THEN NULL ELSE V102 END) AS V102, (CASE WHEN isnan(V103) THEN NULL ELSE V103 END) AS V103, (CASE WHEN isnan(V104) THEN NULL ELSE V104 END) AS V104, (CASE WHEN isnan(V105) THEN NULL ELSE V105 END) AS V105, (CASE WHEN isnan(V106) THEN NULL ELSE V106 END) AS V106, (CASE WHEN isnan(V107) THEN NULL ELSE V107 END) AS V107, (CASE WHEN isnan(V108) THEN NULL ELSE V108 END) AS V108, (CASE WHEN isnan(V109) THEN NULL ELSE V109 END) AS V109, (CASE WHEN isnan(V110) THEN NULL ELSE V110 END) AS V110, (CASE WHEN isnan(V111) THEN NULL ELSE V111 END) AS V111, (CASE WHEN isnan(V112) THEN NULL ELSE V112 END) AS V112, (CASE WHEN isnan(V113) THEN NULL ELSE V113 END) AS V113, (CASE WHEN isnan(V114) THEN NULL ELSE V114 END) AS V114, (CASE WHEN isnan(V115) THEN NULL ELSE V115 END) AS V115, (CASE WHEN isnan(V116) THEN NULL ELSE V116 END) AS V116, (CASE WHEN isnan(V117) THEN NULL ELSE V117 END) AS V117, (CASE WHEN isnan(V118) THEN NULL ELSE V118 END) AS V118, (CASE WHEN isnan(V119) THEN NULL ELSE V119 END) AS V119, (CASE WHEN isnan(V120) THEN NULL ELSE V120 END) AS V120, (CASE WHEN isnan(V121) THEN NULL ELSE V121 END) AS V121, (CASE WHEN isnan(V122) THEN NULL ELSE V122 END) AS V122, (CASE WHEN isnan(V123) THEN NULL ELSE V123 END) AS V123, (CASE WHEN isnan(V124) THEN NULL ELSE V124 END) AS V124, (CASE WHEN isnan(V125) THEN NULL ELSE V125 END) AS V125, (CASE WHEN isnan(V126) THEN NULL ELSE V126 END) AS V126, (CASE WHEN isnan(V127) THEN NULL ELSE V127 END) AS V127, (CASE WHEN isnan(V128) THEN NULL ELSE V128 END) AS V128, (CASE WHEN isnan(V129) THEN NULL ELSE V129 END) AS V129, (CASE WHEN isnan(V130) THEN NULL ELSE V130 END) AS V130, (CASE WHEN isnan(V131) THEN NULL ELSE V131 END) AS V131, (CASE WHEN isnan(V132) THEN NULL ELSE V132 END) AS V132, (CASE WHEN isnan(V133) THEN NULL ELSE V133 END) AS V133, (CASE WHEN isnan(V134) THEN NULL ELSE V134 END) AS V134, (CASE WHEN isnan(V135) THEN NULL ELSE V135 END) AS V135, (CASE WHEN isnan(V136) THEN NULL ELSE V136 END) AS V136, (CASE WHEN isnan(V137) THEN NULL ELSE V137 END) AS V137, (CASE WHEN isnan(V279) THEN NULL ELSE V279 END) AS V279, (CASE WHEN isnan(V280) THEN NULL ELSE V280 END) AS V280, (CASE WHEN isnan(V281) THEN NULL ELSE V281 END) AS V281, (CASE WHEN isnan(V282) THEN NULL ELSE V282 END) AS V282, (CASE WHEN isnan(V283) THEN NULL ELSE V283 END) AS V283, (CASE WHEN isnan(V284) THEN NULL ELSE V284 END) AS V284, (CASE WHEN isnan(V285) THEN NULL ELSE V285 END) AS V285, (CASE WHEN isnan(V286) THEN NULL ELSE V286 END) AS V286, (CASE WHEN isnan(V287) THEN NULL ELSE V287 END) AS V287, (CASE WHEN isnan(V288) THEN NULL ELSE V288 END) AS V288, (CASE WHEN isnan(V289) THEN NULL ELSE V289 END) AS V289, (CASE WHEN isnan(V290) THEN NULL ELSE V290 END) AS V290, (CASE WHEN isnan(V291) THEN NULL ELSE V291 END) AS V291, (CASE WHEN isnan(V292) THEN NULL ELSE V292 END) AS V292, (CASE WHEN isnan(V293) THEN NULL ELSE V293 END) AS V293, (CASE WHEN isnan(V294) THEN NULL ELSE V294 END) AS V294, (CASE WHEN isnan(V295) THEN NULL ELSE V295 END) AS V295, (CASE WHEN isnan(V296) THEN NULL ELSE V296 END) AS V296, (CASE WHEN isnan(V297) THEN NULL ELSE V297 END) AS V297, (CASE WHEN isnan(V298) THEN NULL ELSE V298 END) AS V298, (CASE WHEN isnan(V299) THEN NULL ELSE V299 END) AS V299, (CASE WHEN isnan(V300) THEN NULL ELSE V300 END) AS V300, (CASE WHEN isnan(V301) THEN NULL ELSE V301 END) AS V301, (CASE WHEN isnan(V302) THEN NULL ELSE V302 END) AS V302, (CASE WHEN isnan(V303) THEN NULL ELSE V303 END) AS V303, (CASE WHEN isnan(V304) THEN NULL ELSE V304 END) AS V304, (CASE WHEN isnan(V305) THEN NULL ELSE V305 END) AS V305, (CASE WHEN isnan(V306) THEN NULL ELSE V306 END) AS V306, (CASE WHEN isnan(V307) THEN NULL ELSE V307 END) AS V307, (CASE WHEN isnan(V308) THEN NULL ELSE V308 END) AS V308, (CASE WHEN isnan(V309) THEN NULL ELSE V309 END) AS V309, (CASE WHEN isnan(V310) THEN NULL ELSE V310 END) AS V310, (CASE WHEN isnan(V311) THEN NULL ELSE V311 END) AS V311, (CASE WHEN isnan(V312) THEN NULL ELSE V312 END) AS V312, (CASE WHEN isnan(V313) THEN NULL ELSE V313 END) AS V313, (CASE WHEN isnan(V314) THEN NULL ELSE V314 END) AS V314, (CASE WHEN isnan(V315) THEN NULL ELSE V315 END) AS V315, (CASE WHEN isnan(V316) THEN NULL ELSE V316 END) AS V316, (CASE WHEN isnan(V317) THEN NULL ELSE V317 END) AS V317, (CASE WHEN isnan(V318) THEN NULL ELSE V318 END) AS V318, (CASE WHEN isnan(V319) THEN NULL ELSE V319 END) AS V319, (CASE WHEN isnan(V320) THEN NULL ELSE V320 END) AS V320, (CASE WHEN isnan(V321) THEN NULL ELSE V321 END) AS V321 FROM train_transaction),
n AS (SELECT TransactionID, ((TransactionID IS NOT NULL)::INT + (isFraud IS NOT NULL)::INT + (TransactionDT IS NOT NULL)::INT + (TransactionAmt IS NOT NULL)::INT + (ProductCD IS NOT NULL)::INT + (card1 IS NOT NULL)::INT + (card2 IS NOT NULL)::INT + (card3 IS NOT NULL)::INT + (card4 IS NOT NULL)::INT + (card5 IS NOT NULL)::INT + (card6 IS NOT NULL)::INT + (addr1 IS NOT NULL)::INT + (addr2 IS NOT NULL)::INT + (dist1 IS NOT NULL)::INT + (dist2 IS NOT NULL)::INT + (P_emaildomain IS NOT NULL)::INT + (R_emaildomain IS NOT NULL)::INT + (C1 IS NOT NULL)::INT + (C2 IS NOT NULL)::INT + (C3 IS NOT NULL)::INT + (C4 IS NOT NULL)::INT + (C5 IS NOT NULL)::INT + (C6 IS NOT NULL)::INT + (C7 IS NOT NULL)::INT + (C8 IS NOT NULL)::INT + (C9 IS NOT NULL)::INT + (C10 IS NOT NULL)::INT + (C11 IS NOT NULL)::INT + (C12 IS NOT NULL)::INT + (C13 IS NOT NULL)::INT + (C14 IS NOT NULL)::INT + (D1 IS NOT NULL)::INT + (D2 IS NOT NULL)::INT + (D3 IS NOT NULL)::INT + (D4 IS NOT NULL)::INT + (D5 IS NOT NULL)::INT + (D6 IS NOT NULL)::INT + (D7 IS NOT NULL)::INT + (D8 IS NOT NULL)::INT + (D9 IS NOT NULL)::INT + (D10 IS NOT NULL)::INT + (D11 IS NOT NULL)::INT + (D12 IS NOT NULL)::INT + (D13 IS NOT NULL)::INT + (D14 IS NOT NULL)::INT + (D15 IS NOT NULL)::INT + (M1 IS NOT NULL)::INT + (M2 IS NOT NULL)::INT + (M3 IS NOT NULL)::INT + (M4 IS NOT NULL)::INT + (M5 IS NOT NULL)::INT + (M6 IS NOT NULL)::INT + (M7 IS NOT NULL)::INT + (M8 IS NOT NULL)::INT + (M9 IS NOT NULL)::INT + (V1 IS NOT NULL)::INT + (V2 IS NOT NULL)::INT + (V3 IS NOT NULL)::INT + (V4 IS NOT NULL)::INT + (V5 IS NOT NULL)::INT + (V6 IS NOT NULL)::INT + (V7 IS NOT NULL)::INT + (V8 IS NOT NULL)::INT + (V9 IS NOT NULL)::INT + (V10 IS NOT NULL)::INT + (V11 IS NOT NULL)::INT + (V12 IS NOT NULL)::INT + (V13 IS NOT NULL)::INT + (V14 IS NOT NULL)::INT + (V15 IS NOT NULL)::INT + (V16 IS NOT NULL)::INT + (V17 IS NOT NULL)::INT + (V18 IS NOT NULL)::INT + (V19 IS NOT NULL)::INT + (V20 IS NOT NULL)::INT + (V21 IS NOT NULL)::INT + (V22 IS NOT NULL)::INT + (V23 IS NOT NULL)::INT + (V24 IS NOT NULL)::INT + (V25 IS NOT NULL)::INT + (V26 IS NOT NULL)::INT + (V27 IS NOT NULL)::INT + (V28 IS NOT NULL)::INT + (V29 IS NOT NULL)::INT + (V30 IS NOT NULL)::INT + (V31 IS NOT NULL)::INT + (V32 IS NOT NULL)::INT + (V33 IS NOT NULL)::INT + (V34 IS NOT NULL)::INT + (V35 IS NOT NULL)::INT + (V36 IS NOT NULL)::INT + (V37 IS NOT NULL)::INT + (V38 IS NOT NULL)::INT + (V39 IS NOT NULL)::INT + (V40 IS NOT NULL)::INT + (V96 IS NOT NULL)::INT + (V97 IS NOT NULL)::INT + (V98 IS NOT NULL)::INT + (V99 IS NOT NULL)::INT + (V100 IS NOT NULL)::INT + (V101 IS NOT NULL)::INT + (V102 IS NOT NULL)::INT + (V103 IS NOT NULL)::INT + (V104 IS NOT NULL)::INT + (V105 IS NOT NULL)::INT + (V106 IS NOT NULL)::INT + (V107 IS NOT NULL)::INT + (V108 IS NOT NULL)::INT + (V109 IS NOT NULL)::INT + (V110 IS NOT NULL)::INT + (V111 IS NOT NULL)::INT + (V112 IS NOT NULL)::INT + (V113 IS NOT NULL)::INT + (V114 IS NOT NULL)::INT + (V115 IS NOT NULL)::INT + (V116 IS NOT NULL)::INT + (V117 IS NOT NULL)::INT + (V118 IS NOT NULL)::INT + (V119 IS NOT NULL)::INT + (V120 IS NOT NULL)::INT + (V121 IS NOT NULL)::INT + (V122 IS NOT NULL)::INT + (V123 IS NOT NULL)::INT + (V124 IS NOT NULL)::INT + (V125 IS NOT NULL)::INT + (V126 IS NOT NULL)::INT + (V127 IS NOT NULL)::INT + (V128 IS NOT NULL)::INT + (V129 IS NOT NULL)::INT + (V130 IS NOT NULL)::INT + (V131 IS NOT NULL)::INT + (V132 IS NOT NULL)::INT + (V133 IS NOT NULL)::INT + (V134 IS NOT NULL)::INT + (V135 IS NOT NULL)::INT + (V136 IS NOT NULL)::INT + (V137 IS NOT NULL)::INT + (V279 IS NOT NULL)::INT + (V280 IS NOT NULL)::INT + (V281 IS NOT NULL)::INT + (V282 IS NOT NULL)::INT + (V283 IS NOT NULL)::INT + (V284 IS NOT NULL)::INT + (V285 IS NOT NULL)::INT + (V286 IS NOT NULL)::INT + (V287 IS NOT NULL)::INT + (V288 IS NOT NULL)::INT + (V289 IS NOT NULL)::INT + (V290 IS NOT NULL)::INT + (V291 IS NOT NULL)::INT + (V292 IS NOT NULL)::INT + (V293 IS NOT NULL)::INT + (V294 IS NOT NULL)::INT + (V295 IS NOT NULL)::INT + (V296 IS NOT NULL)::INT + (V297 IS NOT NULL)::INT + (V298 IS NOT NULL)::INT + (V299 IS NOT NULL)::INT + (V300 IS NOT NULL)::INT + (V301 IS NOT NULL)::INT + (V302 IS NOT NULL)::INT + (V303 IS NOT NULL)::INT + (V304 IS NOT NULL)::INT + (V305 IS NOT NULL)::INT + (V306 IS NOT NULL)::INT + (V307 IS NOT NULL)::INT + (V308 IS NOT NULL)::INT + (V309 IS NOT NULL)::INT + (V310 IS NOT NULL)::INT + (V311 IS NOT NULL)::INT + (V312 IS NOT NULL)::INT + (V313 IS NOT NULL)::INT + (V314 IS NOT NULL)::INT + (V315 IS NOT NULL)::INT + (V316 IS NOT NULL)::INT + (V317 IS NOT NULL)::INT + (V318 IS NOT NULL)::INT + (V319 IS NOT NULL)::INT + (V320 IS NOT NULL)::INT + (V321 IS NOT NULL)::INT)::INT AS non_null FROM t)
SELECT * FROM n WHERE non_null >= 120
