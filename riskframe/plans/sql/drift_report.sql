-- KS-flagged V columns and their per-class distribution functions on train.
WITH a AS (SELECT DISTINCT TransactionID AS TransactionID, isFraud AS isFraud, (CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS V1, (CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS V2, (CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS V3, (CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS V4, (CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS V5, (CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS V6, (CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS V7, (CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS V8, (CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS V9, (CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS V10, (CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS V11, (CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS V12, (CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS V13, (CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS V14, (CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS V15, (CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS V16, (CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS V17, (CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS V18, (CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS V19, (CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS V20, (CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS V21, (CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS V22, (CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS V23, (CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS V24, (CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS V25, (CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS V26, (CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS V27, (CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS V28, (CASE WHEN isnan(V29) THEN NULL ELSE V29 END) AS V29, (CASE WHEN isnan(V30) THEN NULL ELSE V30 END) AS V30, (CASE WHEN isnan(V31) THEN NULL ELSE V31 END) AS V31, (CASE WHEN isnan(V32) THEN NULL ELSE V32 END) AS V32, (CASE WHEN isnan(V33) THEN NULL ELSE V33 END) AS V33, (CASE WHEN isnan(V34) THEN NULL ELSE V34 END) AS V34, (CASE WHEN isnan(V35) THEN NULL ELSE V35 END) AS V35, (CASE WHEN isnan(V36) THEN NULL ELSE V36 END) AS V36, (CASE WHEN isnan(V37) THEN NULL ELSE V37 END) AS V37, (CASE WHEN isnan(V38) THEN NULL ELSE V38 END) AS V38, (CASE WHEN isnan(V39) THEN NULL ELSE V39 END) AS V39, (CASE WHEN isnan(V40) THEN NULL ELSE V40 END) AS V40, (CASE WHEN isnan(V96) THEN NULL ELSE V96 END) AS V96, (CASE WHEN isnan(V97) THEN NULL ELSE V97 END) AS V97, (CASE WHEN isnan(V98) THEN NULL ELSE V98 END) AS V98, (CASE WHEN isnan(V99) THEN NULL ELSE V99 END) AS V99, (CASE WHEN isnan(V100) THEN NULL ELSE V100 END) AS V100, (CASE WHEN isnan(V101) THEN NULL ELSE V101 END) AS V101, (CASE WHEN isnan(V102) THEN NULL ELSE V102 END) AS V102, (CASE WHEN isnan(V103) THEN NULL ELSE V103 END) AS V103, (CASE WHEN isnan(V104) THEN NULL ELSE V104 END) AS V104, (CASE WHEN isnan(V105) THEN NULL ELSE V105 END) AS V105, (CASE WHEN isnan(V106) THEN NULL ELSE V106 END) AS V106, (CASE WHEN isnan(V107) THEN NULL ELSE V107 END) AS V107, (CASE WHEN isnan(V108) THEN NULL ELSE V108 END) AS V108, (CASE WHEN isnan(V109) THEN NULL ELSE V109 END) AS V109, (CASE WHEN isnan(V110) THEN NULL ELSE V110 END) AS V110, (CASE WHEN isnan(V111) THEN NULL ELSE V111 END) AS V111, (CASE WHEN isnan(V112) THEN NULL ELSE V112 END) AS V112, (CASE WHEN isnan(V113) THEN NULL ELSE V113 END) AS V113, (CASE WHEN isnan(V114) THEN NULL ELSE V114 END) AS V114, (CASE WHEN isnan(V115) THEN NULL ELSE V115 END) AS V115, (CASE WHEN isnan(V116) THEN NULL ELSE V116 END) AS V116, (CASE WHEN isnan(V117) THEN NULL ELSE V117 END) AS V117, (CASE WHEN isnan(V118) THEN NULL ELSE V118 END) AS V118, (CASE WHEN isnan(V119) THEN NULL ELSE V119 END) AS V119, (CASE WHEN isnan(V120) THEN NULL ELSE V120 END) AS V120, (CASE WHEN isnan(V121) THEN NULL ELSE V121 END) AS V121, (CASE WHEN isnan(V122) THEN NULL ELSE V122 END) AS V122, (CASE WHEN isnan(V123) THEN NULL ELSE V123 END) AS V123, (CASE WHEN isnan(V124) THEN NULL ELSE V124 END) AS V124, (CASE WHEN isnan(V125) THEN NULL ELSE V125 END) AS V125, (CASE WHEN isnan(V126) THEN NULL ELSE V126 END) AS V126, (CASE WHEN isnan(V127) THEN NULL ELSE V127 END) AS V127, (CASE WHEN isnan(V128) THEN NULL ELSE V128 END) AS V128, (CASE WHEN isnan(V129) THEN NULL ELSE V129 END) AS V129, (CASE WHEN isnan(V130) THEN NULL ELSE V130 END) AS V130, (CASE WHEN isnan(V131) THEN NULL ELSE V131 END) AS V131, (CASE WHEN isnan(V132) THEN NULL ELSE V132 END) AS V132, (CASE WHEN isnan(V133) THEN NULL ELSE V133 END) AS V133, (CASE WHEN isnan(V134) THEN NULL ELSE V134 END) AS V134, (CASE WHEN isnan(V135) THEN NULL ELSE V135 END) AS V135, (CASE WHEN isnan(V136) THEN NULL ELSE V136 END) AS V136, (CASE WHEN isnan(V137) THEN NULL ELSE V137 END) AS V137, (CASE WHEN isnan(V279) THEN NULL ELSE V279 END) AS V279, (CASE WHEN isnan(V280) THEN NULL ELSE V280 END) AS V280, (CASE WHEN isnan(V281) THEN NULL ELSE V281 END) AS V281, (CASE WHEN isnan(V282) THEN NULL ELSE V282 END) AS V282, (CASE WHEN isnan(V283) THEN NULL ELSE V283 END) AS V283, (CASE WHEN isnan(V284) THEN NULL ELSE V284 END) AS V284, (CASE WHEN isnan(V285) THEN NULL ELSE V285 END) AS V285, (CASE WHEN isnan(V286) THEN NULL ELSE V286 END) AS V286, (CASE WHEN isnan(V287) THEN NULL ELSE V287 END) AS V287, (CASE WHEN isnan(V288) THEN NULL ELSE V288 END) AS V288, (CASE WHEN isnan(V289) THEN NULL ELSE V289 END) AS V289, (CASE WHEN isnan(V290) THEN NULL ELSE V290 END) AS V290, (CASE WHEN isnan(V291) THEN NULL ELSE V291 END) AS V291, (CASE WHEN isnan(V292) THEN NULL ELSE V292 END) AS V292, (CASE WHEN isnan(V293) THEN NULL ELSE V293 END) AS V293, (CASE WHEN isnan(V294) THEN NULL ELSE V294 END) AS V294, (CASE WHEN isnan(V295) THEN NULL ELSE V295 END) AS V295, (CASE WHEN isnan(V296) THEN NULL ELSE V296 END) AS V296, (CASE WHEN isnan(V297) THEN NULL ELSE V297 END) AS V297, (CASE WHEN isnan(V298) THEN NULL ELSE V298 END) AS V298, (CASE WHEN isnan(V299) THEN NULL ELSE V299 END) AS V299, (CASE WHEN isnan(V300) THEN NULL ELSE V300 END) AS V300, (CASE WHEN isnan(V301) THEN NULL ELSE V301 END) AS V301, (CASE WHEN isnan(V302) THEN NULL ELSE V302 END) AS V302, (CASE WHEN isnan(V303) THEN NULL ELSE V303 END) AS V303, (CASE WHEN isnan(V304) THEN NULL ELSE V304 END) AS V304, (CASE WHEN isnan(V305) THEN NULL ELSE V305 END) AS V305, (CASE WHEN isnan(V306) THEN NULL ELSE V306 END) AS V306, (CASE WHEN isnan(V307) THEN NULL ELSE V307 END) AS V307, (CASE WHEN isnan(V308) THEN NULL ELSE V308 END) AS V308, (CASE WHEN isnan(V309) THEN NULL ELSE V309 END) AS V309, (CASE WHEN isnan(V310) THEN NULL ELSE V310 END) AS V310, (CASE WHEN isnan(V311) THEN NULL ELSE V311 END) AS V311, (CASE WHEN isnan(V312) THEN NULL ELSE V312 END) AS V312, (CASE WHEN isnan(V313) THEN NULL ELSE V313 END) AS V313, (CASE WHEN isnan(V314) THEN NULL ELSE V314 END) AS V314, (CASE WHEN isnan(V315) THEN NULL ELSE V315 END) AS V315, (CASE WHEN isnan(V316) THEN NULL ELSE V316 END) AS V316, (CASE WHEN isnan(V317) THEN NULL ELSE V317 END) AS V317, (CASE WHEN isnan(V318) THEN NULL ELSE V318 END) AS V318, (CASE WHEN isnan(V319) THEN NULL ELSE V319 END) AS V319, (CASE WHEN isnan(V320) THEN NULL ELSE V320 END) AS V320, (CASE WHEN isnan(V321) THEN NULL ELSE V321 END) AS V321 FROM train_transaction),
b AS (SELECT DISTINCT TransactionID AS TransactionID, (CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS V1, (CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS V2, (CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS V3, (CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS V4, (CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS V5, (CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS V6, (CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS V7, (CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS V8, (CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS V9, (CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS V10, (CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS V11, (CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS V12, (CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS V13, (CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS V14, (CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS V15, (CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS V16, (CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS V17, (CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS V18, (CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS V19, (CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS V20, (CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS V21, (CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS V22, (CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS V23, (CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS V24, (CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS V25, (CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS V26, (CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS V27, (CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS V28, (CASE WHEN isnan(V29) THEN NULL ELSE V29 END) AS V29, (CASE WHEN isnan(V30) THEN NULL ELSE V30 END) AS V30, (CASE WHEN isnan(V31) THEN NULL ELSE V31 END) AS V31, (CASE WHEN isnan(V32) THEN NULL ELSE V32 END) AS V32, (CASE WHEN isnan(V33) THEN NULL ELSE V33 END) AS V33, (CASE WHEN isnan(V34) THEN NULL ELSE V34 END) AS V34, (CASE WHEN isnan(V35) THEN NULL ELSE V35 END) AS V35, (CASE WHEN isnan(V36) THEN NULL ELSE V36 END) AS V36, (CASE WHEN isnan(V37) THEN NULL ELSE V37 END) AS V37, (CASE WHEN isnan(V38) THEN NULL ELSE V38 END) AS V38, (CASE WHEN isnan(V39) THEN NULL ELSE V39 END) AS V39, (CASE WHEN isnan(V40) THEN NULL ELSE V40 END) AS V40, (CASE WHEN isnan(V96) THEN NULL ELSE V96 END) AS V96, (CASE WHEN isnan(V97) THEN NULL ELSE V97 END) AS V97, (CASE WHEN isnan(V98) THEN NULL ELSE V98 END) AS V98, (CASE WHEN isnan(V99) THEN NULL ELSE V99 END) AS V99, (CASE WHEN isnan(V100) THEN NULL ELSE V100 END) AS V100, (CASE WHEN isnan(V101) THEN NULL ELSE V101 END) AS V101, (CASE WHEN isnan(V102) THEN NULL ELSE V102 END) AS V102, (CASE WHEN isnan(V103) THEN NULL ELSE V103 END) AS V103, (CASE WHEN isnan(V104) THEN NULL ELSE V104 END) AS V104, (CASE WHEN isnan(V105) THEN NULL ELSE V105 END) AS V105, (CASE WHEN isnan(V106) THEN NULL ELSE V106 END) AS V106, (CASE WHEN isnan(V107) THEN NULL ELSE V107 END) AS V107, (CASE WHEN isnan(V108) THEN NULL ELSE V108 END) AS V108, (CASE WHEN isnan(V109) THEN NULL ELSE V109 END) AS V109, (CASE WHEN isnan(V110) THEN NULL ELSE V110 END) AS V110, (CASE WHEN isnan(V111) THEN NULL ELSE V111 END) AS V111, (CASE WHEN isnan(V112) THEN NULL ELSE V112 END) AS V112, (CASE WHEN isnan(V113) THEN NULL ELSE V113 END) AS V113, (CASE WHEN isnan(V114) THEN NULL ELSE V114 END) AS V114, (CASE WHEN isnan(V115) THEN NULL ELSE V115 END) AS V115, (CASE WHEN isnan(V116) THEN NULL ELSE V116 END) AS V116, (CASE WHEN isnan(V117) THEN NULL ELSE V117 END) AS V117, (CASE WHEN isnan(V118) THEN NULL ELSE V118 END) AS V118, (CASE WHEN isnan(V119) THEN NULL ELSE V119 END) AS V119, (CASE WHEN isnan(V120) THEN NULL ELSE V120 END) AS V120, (CASE WHEN isnan(V121) THEN NULL ELSE V121 END) AS V121, (CASE WHEN isnan(V122) THEN NULL ELSE V122 END) AS V122, (CASE WHEN isnan(V123) THEN NULL ELSE V123 END) AS V123, (CASE WHEN isnan(V124) THEN NULL ELSE V124 END) AS V124, (CASE WHEN isnan(V125) THEN NULL ELSE V125 END) AS V125, (CASE WHEN isnan(V126) THEN NULL ELSE V126 END) AS V126, (CASE WHEN isnan(V127) THEN NULL ELSE V127 END) AS V127, (CASE WHEN isnan(V128) THEN NULL ELSE V128 END) AS V128, (CASE WHEN isnan(V129) THEN NULL ELSE V129 END) AS V129, (CASE WHEN isnan(V130) THEN NULL ELSE V130 END) AS V130, (CASE WHEN isnan(V131) THEN NULL ELSE V131 END) AS V131, (CASE WHEN isnan(V132) THEN NULL ELSE V132 END) AS V132, (CASE WHEN isnan(V133) THEN NULL ELSE V133 END) AS V133, (CASE WHEN isnan(V134) THEN NULL ELSE V134 END) AS V134, (CASE WHEN isnan(V135) THEN NULL ELSE V135 END) AS V135, (CASE WHEN isnan(V136) THEN NULL ELSE V136 END) AS V136, (CASE WHEN isnan(V137) THEN NULL ELSE V137 END) AS V137, (CASE WHEN isnan(V279) THEN NULL ELSE V279 END) AS V279, (CASE WHEN isnan(V280) THEN NULL ELSE V280 END) AS V280, (CASE WHEN isnan(V281) THEN NULL ELSE V281 END) AS V281, (CASE WHEN isnan(V282) THEN NULL ELSE V282 END) AS V282, (CASE WHEN isnan(V283) THEN NULL ELSE V283 END) AS V283, (CASE WHEN isnan(V284) THEN NULL ELSE V284 END) AS V284, (CASE WHEN isnan(V285) THEN NULL ELSE V285 END) AS V285, (CASE WHEN isnan(V286) THEN NULL ELSE V286 END) AS V286, (CASE WHEN isnan(V287) THEN NULL ELSE V287 END) AS V287, (CASE WHEN isnan(V288) THEN NULL ELSE V288 END) AS V288, (CASE WHEN isnan(V289) THEN NULL ELSE V289 END) AS V289, (CASE WHEN isnan(V290) THEN NULL ELSE V290 END) AS V290, (CASE WHEN isnan(V291) THEN NULL ELSE V291 END) AS V291, (CASE WHEN isnan(V292) THEN NULL ELSE V292 END) AS V292, (CASE WHEN isnan(V293) THEN NULL ELSE V293 END) AS V293, (CASE WHEN isnan(V294) THEN NULL ELSE V294 END) AS V294, (CASE WHEN isnan(V295) THEN NULL ELSE V295 END) AS V295, (CASE WHEN isnan(V296) THEN NULL ELSE V296 END) AS V296, (CASE WHEN isnan(V297) THEN NULL ELSE V297 END) AS V297, (CASE WHEN isnan(V298) THEN NULL ELSE V298 END) AS V298, (CASE WHEN isnan(V299) THEN NULL ELSE V299 END) AS V299, (CASE WHEN isnan(V300) THEN NULL ELSE V300 END) AS V300, (CASE WHEN isnan(V301) THEN NULL ELSE V301 END) AS V301, (CASE WHEN isnan(V302) THEN NULL ELSE V302 END) AS V302, (CASE WHEN isnan(V303) THEN NULL ELSE V303 END) AS V303, (CASE WHEN isnan(V304) THEN NULL ELSE V304 END) AS V304, (CASE WHEN isnan(V305) THEN NULL ELSE V305 END) AS V305, (CASE WHEN isnan(V306) THEN NULL ELSE V306 END) AS V306, (CASE WHEN isnan(V307) THEN NULL ELSE V307 END) AS V307, (CASE WHEN isnan(V308) THEN NULL ELSE V308 END) AS V308, (CASE WHEN isnan(V309) THEN NULL ELSE V309 END) AS V309, (CASE WHEN isnan(V310) THEN NULL ELSE V310 END) AS V310, (CASE WHEN isnan(V311) THEN NULL ELSE V311 END) AS V311, (CASE WHEN isnan(V312) THEN NULL ELSE V312 END) AS V312, (CASE WHEN isnan(V313) THEN NULL ELSE V313 END) AS V313, (CASE WHEN isnan(V314) THEN NULL ELSE V314 END) AS V314, (CASE WHEN isnan(V315) THEN NULL ELSE V315 END) AS V315, (CASE WHEN isnan(V316) THEN NULL ELSE V316 END) AS V316, (CASE WHEN isnan(V317) THEN NULL ELSE V317 END) AS V317, (CASE WHEN isnan(V318) THEN NULL ELSE V318 END) AS V318, (CASE WHEN isnan(V319) THEN NULL ELSE V319 END) AS V319, (CASE WHEN isnan(V320) THEN NULL ELSE V320 END) AS V320, (CASE WHEN isnan(V321) THEN NULL ELSE V321 END) AS V321 FROM test_transaction),
l AS (SELECT 'V1' AS feature, 'a' AS side, V1 AS v FROM a UNION ALL SELECT 'V1', 'b', V1 FROM b
  UNION ALL SELECT 'V2' AS feature, 'a' AS side, V2 AS v FROM a UNION ALL SELECT 'V2', 'b', V2 FROM b
  UNION ALL SELECT 'V3' AS feature, 'a' AS side, V3 AS v FROM a UNION ALL SELECT 'V3', 'b', V3 FROM b
  UNION ALL SELECT 'V4' AS feature, 'a' AS side, V4 AS v FROM a UNION ALL SELECT 'V4', 'b', V4 FROM b
  UNION ALL SELECT 'V5' AS feature, 'a' AS side, V5 AS v FROM a UNION ALL SELECT 'V5', 'b', V5 FROM b
  UNION ALL SELECT 'V6' AS feature, 'a' AS side, V6 AS v FROM a UNION ALL SELECT 'V6', 'b', V6 FROM b
  UNION ALL SELECT 'V7' AS feature, 'a' AS side, V7 AS v FROM a UNION ALL SELECT 'V7', 'b', V7 FROM b
  UNION ALL SELECT 'V8' AS feature, 'a' AS side, V8 AS v FROM a UNION ALL SELECT 'V8', 'b', V8 FROM b
  UNION ALL SELECT 'V9' AS feature, 'a' AS side, V9 AS v FROM a UNION ALL SELECT 'V9', 'b', V9 FROM b
  UNION ALL SELECT 'V10' AS feature, 'a' AS side, V10 AS v FROM a UNION ALL SELECT 'V10', 'b', V10 FROM b
  UNION ALL SELECT 'V11' AS feature, 'a' AS side, V11 AS v FROM a UNION ALL SELECT 'V11', 'b', V11 FROM b
  UNION ALL SELECT 'V12' AS feature, 'a' AS side, V12 AS v FROM a UNION ALL SELECT 'V12', 'b', V12 FROM b
  UNION ALL SELECT 'V13' AS feature, 'a' AS side, V13 AS v FROM a UNION ALL SELECT 'V13', 'b', V13 FROM b
  UNION ALL SELECT 'V14' AS feature, 'a' AS side, V14 AS v FROM a UNION ALL SELECT 'V14', 'b', V14 FROM b
  UNION ALL SELECT 'V15' AS feature, 'a' AS side, V15 AS v FROM a UNION ALL SELECT 'V15', 'b', V15 FROM b
  UNION ALL SELECT 'V16' AS feature, 'a' AS side, V16 AS v FROM a UNION ALL SELECT 'V16', 'b', V16 FROM b
  UNION ALL SELECT 'V17' AS feature, 'a' AS side, V17 AS v FROM a UNION ALL SELECT 'V17', 'b', V17 FROM b
  UNION ALL SELECT 'V18' AS feature, 'a' AS side, V18 AS v FROM a UNION ALL SELECT 'V18', 'b', V18 FROM b
  UNION ALL SELECT 'V19' AS feature, 'a' AS side, V19 AS v FROM a UNION ALL SELECT 'V19', 'b', V19 FROM b
  UNION ALL SELECT 'V20' AS feature, 'a' AS side, V20 AS v FROM a UNION ALL SELECT 'V20', 'b', V20 FROM b
  UNION ALL SELECT 'V21' AS feature, 'a' AS side, V21 AS v FROM a UNION ALL SELECT 'V21', 'b', V21 FROM b
  UNION ALL SELECT 'V22' AS feature, 'a' AS side, V22 AS v FROM a UNION ALL SELECT 'V22', 'b', V22 FROM b
  UNION ALL SELECT 'V23' AS feature, 'a' AS side, V23 AS v FROM a UNION ALL SELECT 'V23', 'b', V23 FROM b
  UNION ALL SELECT 'V24' AS feature, 'a' AS side, V24 AS v FROM a UNION ALL SELECT 'V24', 'b', V24 FROM b
  UNION ALL SELECT 'V25' AS feature, 'a' AS side, V25 AS v FROM a UNION ALL SELECT 'V25', 'b', V25 FROM b
  UNION ALL SELECT 'V26' AS feature, 'a' AS side, V26 AS v FROM a UNION ALL SELECT 'V26', 'b', V26 FROM b
  UNION ALL SELECT 'V27' AS feature, 'a' AS side, V27 AS v FROM a UNION ALL SELECT 'V27', 'b', V27 FROM b
  UNION ALL SELECT 'V28' AS feature, 'a' AS side, V28 AS v FROM a UNION ALL SELECT 'V28', 'b', V28 FROM b
  UNION ALL SELECT 'V29' AS feature, 'a' AS side, V29 AS v FROM a UNION ALL SELECT 'V29', 'b', V29 FROM b
  UNION ALL SELECT 'V30' AS feature, 'a' AS side, V30 AS v FROM a UNION ALL SELECT 'V30', 'b', V30 FROM b
  UNION ALL SELECT 'V31' AS feature, 'a' AS side, V31 AS v FROM a UNION ALL SELECT 'V31', 'b', V31 FROM b
  UNION ALL SELECT 'V32' AS feature, 'a' AS side, V32 AS v FROM a UNION ALL SELECT 'V32', 'b', V32 FROM b
  UNION ALL SELECT 'V33' AS feature, 'a' AS side, V33 AS v FROM a UNION ALL SELECT 'V33', 'b', V33 FROM b
  UNION ALL SELECT 'V34' AS feature, 'a' AS side, V34 AS v FROM a UNION ALL SELECT 'V34', 'b', V34 FROM b
  UNION ALL SELECT 'V35' AS feature, 'a' AS side, V35 AS v FROM a UNION ALL SELECT 'V35', 'b', V35 FROM b
  UNION ALL SELECT 'V36' AS feature, 'a' AS side, V36 AS v FROM a UNION ALL SELECT 'V36', 'b', V36 FROM b
  UNION ALL SELECT 'V37' AS feature, 'a' AS side, V37 AS v FROM a UNION ALL SELECT 'V37', 'b', V37 FROM b
  UNION ALL SELECT 'V38' AS feature, 'a' AS side, V38 AS v FROM a UNION ALL SELECT 'V38', 'b', V38 FROM b
  UNION ALL SELECT 'V39' AS feature, 'a' AS side, V39 AS v FROM a UNION ALL SELECT 'V39', 'b', V39 FROM b
  UNION ALL SELECT 'V40' AS feature, 'a' AS side, V40 AS v FROM a UNION ALL SELECT 'V40', 'b', V40 FROM b
  UNION ALL SELECT 'V96' AS feature, 'a' AS side, V96 AS v FROM a UNION ALL SELECT 'V96', 'b', V96 FROM b
  UNION ALL SELECT 'V97' AS feature, 'a' AS side, V97 AS v FROM a UNION ALL SELECT 'V97', 'b', V97 FROM b
  UNION ALL SELECT 'V98' AS feature, 'a' AS side, V98 AS v FROM a UNION ALL SELECT 'V98', 'b', V98 FROM b
  UNION ALL SELECT 'V99' AS feature, 'a' AS side, V99 AS v FROM a UNION ALL SELECT 'V99', 'b', V99 FROM b
  UNION ALL SELECT 'V100' AS feature, 'a' AS side, V100 AS v FROM a UNION ALL SELECT 'V100', 'b', V100 FROM b
  UNION ALL SELECT 'V101' AS feature, 'a' AS side, V101 AS v FROM a UNION ALL SELECT 'V101', 'b', V101 FROM b
  UNION ALL SELECT 'V102' AS feature, 'a' AS side, V102 AS v FROM a UNION ALL SELECT 'V102', 'b', V102 FROM b
  UNION ALL SELECT 'V103' AS feature, 'a' AS side, V103 AS v FROM a UNION ALL SELECT 'V103', 'b', V103 FROM b
  UNION ALL SELECT 'V104' AS feature, 'a' AS side, V104 AS v FROM a UNION ALL SELECT 'V104', 'b', V104 FROM b
  UNION ALL SELECT 'V105' AS feature, 'a' AS side, V105 AS v FROM a UNION ALL SELECT 'V105', 'b', V105 FROM b
  UNION ALL SELECT 'V106' AS feature, 'a' AS side, V106 AS v FROM a UNION ALL SELECT 'V106', 'b', V106 FROM b
  UNION ALL SELECT 'V107' AS feature, 'a' AS side, V107 AS v FROM a UNION ALL SELECT 'V107', 'b', V107 FROM b
  UNION ALL SELECT 'V108' AS feature, 'a' AS side, V108 AS v FROM a UNION ALL SELECT 'V108', 'b', V108 FROM b
  UNION ALL SELECT 'V109' AS feature, 'a' AS side, V109 AS v FROM a UNION ALL SELECT 'V109', 'b', V109 FROM b
  UNION ALL SELECT 'V110' AS feature, 'a' AS side, V110 AS v FROM a UNION ALL SELECT 'V110', 'b', V110 FROM b
  UNION ALL SELECT 'V111' AS feature, 'a' AS side, V111 AS v FROM a UNION ALL SELECT 'V111', 'b', V111 FROM b
  UNION ALL SELECT 'V112' AS feature, 'a' AS side, V112 AS v FROM a UNION ALL SELECT 'V112', 'b', V112 FROM b
  UNION ALL SELECT 'V113' AS feature, 'a' AS side, V113 AS v FROM a UNION ALL SELECT 'V113', 'b', V113 FROM b
  UNION ALL SELECT 'V114' AS feature, 'a' AS side, V114 AS v FROM a UNION ALL SELECT 'V114', 'b', V114 FROM b
  UNION ALL SELECT 'V115' AS feature, 'a' AS side, V115 AS v FROM a UNION ALL SELECT 'V115', 'b', V115 FROM b
  UNION ALL SELECT 'V116' AS feature, 'a' AS side, V116 AS v FROM a UNION ALL SELECT 'V116', 'b', V116 FROM b
  UNION ALL SELECT 'V117' AS feature, 'a' AS side, V117 AS v FROM a UNION ALL SELECT 'V117', 'b', V117 FROM b
  UNION ALL SELECT 'V118' AS feature, 'a' AS side, V118 AS v FROM a UNION ALL SELECT 'V118', 'b', V118 FROM b
  UNION ALL SELECT 'V119' AS feature, 'a' AS side, V119 AS v FROM a UNION ALL SELECT 'V119', 'b', V119 FROM b
  UNION ALL SELECT 'V120' AS feature, 'a' AS side, V120 AS v FROM a UNION ALL SELECT 'V120', 'b', V120 FROM b
  UNION ALL SELECT 'V121' AS feature, 'a' AS side, V121 AS v FROM a UNION ALL SELECT 'V121', 'b', V121 FROM b
  UNION ALL SELECT 'V122' AS feature, 'a' AS side, V122 AS v FROM a UNION ALL SELECT 'V122', 'b', V122 FROM b
  UNION ALL SELECT 'V123' AS feature, 'a' AS side, V123 AS v FROM a UNION ALL SELECT 'V123', 'b', V123 FROM b
  UNION ALL SELECT 'V124' AS feature, 'a' AS side, V124 AS v FROM a UNION ALL SELECT 'V124', 'b', V124 FROM b
  UNION ALL SELECT 'V125' AS feature, 'a' AS side, V125 AS v FROM a UNION ALL SELECT 'V125', 'b', V125 FROM b
  UNION ALL SELECT 'V126' AS feature, 'a' AS side, V126 AS v FROM a UNION ALL SELECT 'V126', 'b', V126 FROM b
  UNION ALL SELECT 'V127' AS feature, 'a' AS side, V127 AS v FROM a UNION ALL SELECT 'V127', 'b', V127 FROM b
  UNION ALL SELECT 'V128' AS feature, 'a' AS side, V128 AS v FROM a UNION ALL SELECT 'V128', 'b', V128 FROM b
  UNION ALL SELECT 'V129' AS feature, 'a' AS side, V129 AS v FROM a UNION ALL SELECT 'V129', 'b', V129 FROM b
  UNION ALL SELECT 'V130' AS feature, 'a' AS side, V130 AS v FROM a UNION ALL SELECT 'V130', 'b', V130 FROM b
  UNION ALL SELECT 'V131' AS feature, 'a' AS side, V131 AS v FROM a UNION ALL SELECT 'V131', 'b', V131 FROM b
  UNION ALL SELECT 'V132' AS feature, 'a' AS side, V132 AS v FROM a UNION ALL SELECT 'V132', 'b', V132 FROM b
  UNION ALL SELECT 'V133' AS feature, 'a' AS side, V133 AS v FROM a UNION ALL SELECT 'V133', 'b', V133 FROM b
  UNION ALL SELECT 'V134' AS feature, 'a' AS side, V134 AS v FROM a UNION ALL SELECT 'V134', 'b', V134 FROM b
  UNION ALL SELECT 'V135' AS feature, 'a' AS side, V135 AS v FROM a UNION ALL SELECT 'V135', 'b', V135 FROM b
  UNION ALL SELECT 'V136' AS feature, 'a' AS side, V136 AS v FROM a UNION ALL SELECT 'V136', 'b', V136 FROM b
  UNION ALL SELECT 'V137' AS feature, 'a' AS side, V137 AS v FROM a UNION ALL SELECT 'V137', 'b', V137 FROM b
  UNION ALL SELECT 'V279' AS feature, 'a' AS side, V279 AS v FROM a UNION ALL SELECT 'V279', 'b', V279 FROM b
  UNION ALL SELECT 'V280' AS feature, 'a' AS side, V280 AS v FROM a UNION ALL SELECT 'V280', 'b', V280 FROM b
  UNION ALL SELECT 'V281' AS feature, 'a' AS side, V281 AS v FROM a UNION ALL SELECT 'V281', 'b', V281 FROM b
  UNION ALL SELECT 'V282' AS feature, 'a' AS side, V282 AS v FROM a UNION ALL SELECT 'V282', 'b', V282 FROM b
  UNION ALL SELECT 'V283' AS feature, 'a' AS side, V283 AS v FROM a UNION ALL SELECT 'V283', 'b', V283 FROM b
  UNION ALL SELECT 'V284' AS feature, 'a' AS side, V284 AS v FROM a UNION ALL SELECT 'V284', 'b', V284 FROM b
  UNION ALL SELECT 'V285' AS feature, 'a' AS side, V285 AS v FROM a UNION ALL SELECT 'V285', 'b', V285 FROM b
  UNION ALL SELECT 'V286' AS feature, 'a' AS side, V286 AS v FROM a UNION ALL SELECT 'V286', 'b', V286 FROM b
  UNION ALL SELECT 'V287' AS feature, 'a' AS side, V287 AS v FROM a UNION ALL SELECT 'V287', 'b', V287 FROM b
  UNION ALL SELECT 'V288' AS feature, 'a' AS side, V288 AS v FROM a UNION ALL SELECT 'V288', 'b', V288 FROM b
  UNION ALL SELECT 'V289' AS feature, 'a' AS side, V289 AS v FROM a UNION ALL SELECT 'V289', 'b', V289 FROM b
  UNION ALL SELECT 'V290' AS feature, 'a' AS side, V290 AS v FROM a UNION ALL SELECT 'V290', 'b', V290 FROM b
  UNION ALL SELECT 'V291' AS feature, 'a' AS side, V291 AS v FROM a UNION ALL SELECT 'V291', 'b', V291 FROM b
  UNION ALL SELECT 'V292' AS feature, 'a' AS side, V292 AS v FROM a UNION ALL SELECT 'V292', 'b', V292 FROM b
  UNION ALL SELECT 'V293' AS feature, 'a' AS side, V293 AS v FROM a UNION ALL SELECT 'V293', 'b', V293 FROM b
  UNION ALL SELECT 'V294' AS feature, 'a' AS side, V294 AS v FROM a UNION ALL SELECT 'V294', 'b', V294 FROM b
  UNION ALL SELECT 'V295' AS feature, 'a' AS side, V295 AS v FROM a UNION ALL SELECT 'V295', 'b', V295 FROM b
  UNION ALL SELECT 'V296' AS feature, 'a' AS side, V296 AS v FROM a UNION ALL SELECT 'V296', 'b', V296 FROM b
  UNION ALL SELECT 'V297' AS feature, 'a' AS side, V297 AS v FROM a UNION ALL SELECT 'V297', 'b', V297 FROM b
  UNION ALL SELECT 'V298' AS feature, 'a' AS side, V298 AS v FROM a UNION ALL SELECT 'V298', 'b', V298 FROM b
  UNION ALL SELECT 'V299' AS feature, 'a' AS side, V299 AS v FROM a UNION ALL SELECT 'V299', 'b', V299 FROM b
  UNION ALL SELECT 'V300' AS feature, 'a' AS side, V300 AS v FROM a UNION ALL SELECT 'V300', 'b', V300 FROM b
  UNION ALL SELECT 'V301' AS feature, 'a' AS side, V301 AS v FROM a UNION ALL SELECT 'V301', 'b', V301 FROM b
  UNION ALL SELECT 'V302' AS feature, 'a' AS side, V302 AS v FROM a UNION ALL SELECT 'V302', 'b', V302 FROM b
  UNION ALL SELECT 'V303' AS feature, 'a' AS side, V303 AS v FROM a UNION ALL SELECT 'V303', 'b', V303 FROM b
  UNION ALL SELECT 'V304' AS feature, 'a' AS side, V304 AS v FROM a UNION ALL SELECT 'V304', 'b', V304 FROM b
  UNION ALL SELECT 'V305' AS feature, 'a' AS side, V305 AS v FROM a UNION ALL SELECT 'V305', 'b', V305 FROM b
  UNION ALL SELECT 'V306' AS feature, 'a' AS side, V306 AS v FROM a UNION ALL SELECT 'V306', 'b', V306 FROM b
  UNION ALL SELECT 'V307' AS feature, 'a' AS side, V307 AS v FROM a UNION ALL SELECT 'V307', 'b', V307 FROM b
  UNION ALL SELECT 'V308' AS feature, 'a' AS side, V308 AS v FROM a UNION ALL SELECT 'V308', 'b', V308 FROM b
  UNION ALL SELECT 'V309' AS feature, 'a' AS side, V309 AS v FROM a UNION ALL SELECT 'V309', 'b', V309 FROM b
  UNION ALL SELECT 'V310' AS feature, 'a' AS side, V310 AS v FROM a UNION ALL SELECT 'V310', 'b', V310 FROM b
  UNION ALL SELECT 'V311' AS feature, 'a' AS side, V311 AS v FROM a UNION ALL SELECT 'V311', 'b', V311 FROM b
  UNION ALL SELECT 'V312' AS feature, 'a' AS side, V312 AS v FROM a UNION ALL SELECT 'V312', 'b', V312 FROM b
  UNION ALL SELECT 'V313' AS feature, 'a' AS side, V313 AS v FROM a UNION ALL SELECT 'V313', 'b', V313 FROM b
  UNION ALL SELECT 'V314' AS feature, 'a' AS side, V314 AS v FROM a UNION ALL SELECT 'V314', 'b', V314 FROM b
  UNION ALL SELECT 'V315' AS feature, 'a' AS side, V315 AS v FROM a UNION ALL SELECT 'V315', 'b', V315 FROM b
  UNION ALL SELECT 'V316' AS feature, 'a' AS side, V316 AS v FROM a UNION ALL SELECT 'V316', 'b', V316 FROM b
  UNION ALL SELECT 'V317' AS feature, 'a' AS side, V317 AS v FROM a UNION ALL SELECT 'V317', 'b', V317 FROM b
  UNION ALL SELECT 'V318' AS feature, 'a' AS side, V318 AS v FROM a UNION ALL SELECT 'V318', 'b', V318 FROM b
  UNION ALL SELECT 'V319' AS feature, 'a' AS side, V319 AS v FROM a UNION ALL SELECT 'V319', 'b', V319 FROM b
  UNION ALL SELECT 'V320' AS feature, 'a' AS side, V320 AS v FROM a UNION ALL SELECT 'V320', 'b', V320 FROM b
  UNION ALL SELECT 'V321' AS feature, 'a' AS side, V321 AS v FROM a UNION ALL SELECT 'V321', 'b', V321 FROM b),
c AS (SELECT feature, v, count(*) FILTER (WHERE side = 'a') AS ca, count(*) FILTER (WHERE side = 'b') AS cb FROM l WHERE v IS NOT NULL GROUP BY ALL),
s AS (SELECT feature, sum(ca) OVER w / sum(ca) OVER (PARTITION BY feature) AS fa, sum(cb) OVER w / sum(cb) OVER (PARTITION BY feature) AS fb,
             sum(ca) OVER (PARTITION BY feature) AS n, sum(cb) OVER (PARTITION BY feature) AS m
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY v)),
d AS (SELECT feature, max(abs(fa - fb)) AS ks_d, any_value(n) AS n, any_value(m) AS m FROM s GROUP BY feature),
k AS (SELECT feature, ks_d, least(0, ln(2) - 2 * ks_d * ks_d * n * m / (n + m)) AS ln_p FROM d WHERE n > 0 AND m > 0),
f AS (SELECT * FROM k WHERE ln_p < -745),
t AS (SELECT 'V1' AS feature, isFraud, V1 AS v FROM a
  UNION ALL SELECT 'V2' AS feature, isFraud, V2 AS v FROM a
  UNION ALL SELECT 'V3' AS feature, isFraud, V3 AS v FROM a
  UNION ALL SELECT 'V4' AS feature, isFraud, V4 AS v FROM a
  UNION ALL SELECT 'V5' AS feature, isFraud, V5 AS v FROM a
  UNION ALL SELECT 'V6' AS feature, isFraud, V6 AS v FROM a
  UNION ALL SELECT 'V7' AS feature, isFraud, V7 AS v FROM a
  UNION ALL SELECT 'V8' AS feature, isFraud, V8 AS v FROM a
  UNION ALL SELECT 'V9' AS feature, isFraud, V9 AS v FROM a
  UNION ALL SELECT 'V10' AS feature, isFraud, V10 AS v FROM a
  UNION ALL SELECT 'V11' AS feature, isFraud, V11 AS v FROM a
  UNION ALL SELECT 'V12' AS feature, isFraud, V12 AS v FROM a
  UNION ALL SELECT 'V13' AS feature, isFraud, V13 AS v FROM a
  UNION ALL SELECT 'V14' AS feature, isFraud, V14 AS v FROM a
  UNION ALL SELECT 'V15' AS feature, isFraud, V15 AS v FROM a
  UNION ALL SELECT 'V16' AS feature, isFraud, V16 AS v FROM a
  UNION ALL SELECT 'V17' AS feature, isFraud, V17 AS v FROM a
  UNION ALL SELECT 'V18' AS feature, isFraud, V18 AS v FROM a
  UNION ALL SELECT 'V19' AS feature, isFraud, V19 AS v FROM a
  UNION ALL SELECT 'V20' AS feature, isFraud, V20 AS v FROM a
  UNION ALL SELECT 'V21' AS feature, isFraud, V21 AS v FROM a
  UNION ALL SELECT 'V22' AS feature, isFraud, V22 AS v FROM a
  UNION ALL SELECT 'V23' AS feature, isFraud, V23 AS v FROM a
  UNION ALL SELECT 'V24' AS feature, isFraud, V24 AS v FROM a
  UNION ALL SELECT 'V25' AS feature, isFraud, V25 AS v FROM a
  UNION ALL SELECT 'V26' AS feature, isFraud, V26 AS v FROM a
  UNION ALL SELECT 'V27' AS feature, isFraud, V27 AS v FROM a
  UNION ALL SELECT 'V28' AS feature, isFraud, V28 AS v FROM a
  UNION ALL SELECT 'V29' AS feature, isFraud, V29 AS v FROM a
  UNION ALL SELECT 'V30' AS feature, isFraud, V30 AS v FROM a
  UNION ALL SELECT 'V31' AS feature, isFraud, V31 AS v FROM a
  UNION ALL SELECT 'V32' AS feature, isFraud, V32 AS v FROM a
  UNION ALL SELECT 'V33' AS feature, isFraud, V33 AS v FROM a
  UNION ALL SELECT 'V34' AS feature, isFraud, V34 AS v FROM a
  UNION ALL SELECT 'V35' AS feature, isFraud, V35 AS v FROM a
  UNION ALL SELECT 'V36' AS feature, isFraud, V36 AS v FROM a
  UNION ALL SELECT 'V37' AS feature, isFraud, V37 AS v FROM a
  UNION ALL SELECT 'V38' AS feature, isFraud, V38 AS v FROM a
  UNION ALL SELECT 'V39' AS feature, isFraud, V39 AS v FROM a
  UNION ALL SELECT 'V40' AS feature, isFraud, V40 AS v FROM a
  UNION ALL SELECT 'V96' AS feature, isFraud, V96 AS v FROM a
  UNION ALL SELECT 'V97' AS feature, isFraud, V97 AS v FROM a
  UNION ALL SELECT 'V98' AS feature, isFraud, V98 AS v FROM a
  UNION ALL SELECT 'V99' AS feature, isFraud, V99 AS v FROM a
  UNION ALL SELECT 'V100' AS feature, isFraud, V100 AS v FROM a
  UNION ALL SELECT 'V101' AS feature, isFraud, V101 AS v FROM a
  UNION ALL SELECT 'V102' AS feature, isFraud, V102 AS v FROM a
  UNION ALL SELECT 'V103' AS feature, isFraud, V103 AS v FROM a
  UNION ALL SELECT 'V104' AS feature, isFraud, V104 AS v FROM a
  UNION ALL SELECT 'V105' AS feature, isFraud, V105 AS v FROM a
  UNION ALL SELECT 'V106' AS feature, isFraud, V106 AS v FROM a
  UNION ALL SELECT 'V107' AS feature, isFraud, V107 AS v FROM a
  UNION ALL SELECT 'V108' AS feature, isFraud, V108 AS v FROM a
  UNION ALL SELECT 'V109' AS feature, isFraud, V109 AS v FROM a
  UNION ALL SELECT 'V110' AS feature, isFraud, V110 AS v FROM a
  UNION ALL SELECT 'V111' AS feature, isFraud, V111 AS v FROM a
  UNION ALL SELECT 'V112' AS feature, isFraud, V112 AS v FROM a
  UNION ALL SELECT 'V113' AS feature, isFraud, V113 AS v FROM a
  UNION ALL SELECT 'V114' AS feature, isFraud, V114 AS v FROM a
  UNION ALL SELECT 'V115' AS feature, isFraud, V115 AS v FROM a
  UNION ALL SELECT 'V116' AS feature, isFraud, V116 AS v FROM a
  UNION ALL SELECT 'V117' AS feature, isFraud, V117 AS v FROM a
  UNION ALL SELECT 'V118' AS feature, isFraud, V118 AS v FROM a
  UNION ALL SELECT 'V119' AS feature, isFraud, V119 AS v FROM a
  UNION ALL SELECT 'V120' AS feature, isFraud, V120 AS v FROM a
  UNION ALL SELECT 'V121' AS feature, isFraud, V121 AS v FROM a
  UNION ALL SELECT 'V122' AS feature, isFraud, V122 AS v FROM a
  UNION ALL SELECT 'V123' AS feature, isFraud, V123 AS v FROM a
  UNION ALL SELECT 'V124' AS feature, isFraud, V124 AS v FROM a
  UNION ALL SELECT 'V125' AS feature, isFraud, V125 AS v FROM a
  UNION ALL SELECT 'V126' AS feature, isFraud, V126 AS v FROM a
  UNION ALL SELECT 'V127' AS feature, isFraud, V127 AS v FROM a
  UNION ALL SELECT 'V128' AS feature, isFraud, V128 AS v FROM a
  UNION ALL SELECT 'V129' AS feature, isFraud, V129 AS v FROM a
  UNION ALL SELECT 'V130' AS feature, isFraud, V130 AS v FROM a
  UNION ALL SELECT 'V131' AS feature, isFraud, V131 AS v FROM a
  UNION ALL SELECT 'V132' AS feature, isFraud, V132 AS v FROM a
  UNION ALL SELECT 'V133' AS feature, isFraud, V133 AS v FROM a
  UNION ALL SELECT 'V134' AS feature, isFraud, V134 AS v FROM a
  UNION ALL SELECT 'V135' AS feature, isFraud, V135 AS v FROM a
  UNION ALL SELECT 'V136' AS feature, isFraud, V136 AS v FROM a
  UNION ALL SELECT 'V137' AS feature, isFraud, V137 AS v FROM a
  UNION ALL SELECT 'V279' AS feature, isFraud, V279 AS v FROM a
  UNION ALL SELECT 'V280' AS feature, isFraud, V280 AS v FROM a
  UNION ALL SELECT 'V281' AS feature, isFraud, V281 AS v FROM a
  UNION ALL SELECT 'V282' AS feature, isFraud, V282 AS v FROM a
  UNION ALL SELECT 'V283' AS feature, isFraud, V283 AS v FROM a
  UNION ALL SELECT 'V284' AS feature, isFraud, V284 AS v FROM a
  UNION ALL SELECT 'V285' AS feature, isFraud, V285 AS v FROM a
  UNION ALL SELECT 'V286' AS feature, isFraud, V286 AS v FROM a
  UNION ALL SELECT 'V287' AS feature, isFraud, V287 AS v FROM a
  UNION ALL SELECT 'V288' AS feature, isFraud, V288 AS v FROM a
  UNION ALL SELECT 'V289' AS feature, isFraud, V289 AS v FROM a
  UNION ALL SELECT 'V290' AS feature, isFraud, V290 AS v FROM a
  UNION ALL SELECT 'V291' AS feature, isFraud, V291 AS v FROM a
  UNION ALL SELECT 'V292' AS feature, isFraud, V292 AS v FROM a
  UNION ALL SELECT 'V293' AS feature, isFraud, V293 AS v FROM a
  UNION ALL SELECT 'V294' AS feature, isFraud, V294 AS v FROM a
  UNION ALL SELECT 'V295' AS feature, isFraud, V295 AS v FROM a
  UNION ALL SELECT 'V296' AS feature, isFraud, V296 AS v FROM a
  UNION ALL SELECT 'V297' AS feature, isFraud, V297 AS v FROM a
  UNION ALL SELECT 'V298' AS feature, isFraud, V298 AS v FROM a
  UNION ALL SELECT 'V299' AS feature, isFraud, V299 AS v FROM a
  UNION ALL SELECT 'V300' AS feature, isFraud, V300 AS v FROM a
  UNION ALL SELECT 'V301' AS feature, isFraud, V301 AS v FROM a
  UNION ALL SELECT 'V302' AS feature, isFraud, V302 AS v FROM a
  UNION ALL SELECT 'V303' AS feature, isFraud, V303 AS v FROM a
  UNION ALL SELECT 'V304' AS feature, isFraud, V304 AS v FROM a
  UNION ALL SELECT 'V305' AS feature, isFraud, V305 AS v FROM a
  UNION ALL SELECT 'V306' AS feature, isFraud, V306 AS v FROM a
  UNION ALL SELECT 'V307' AS feature, isFraud, V307 AS v FROM a
  UNION ALL SELECT 'V308' AS feature, isFraud, V308 AS v FROM a
  UNION ALL SELECT 'V309' AS feature, isFraud, V309 AS v FROM a
  UNION ALL SELECT 'V310' AS feature, isFraud, V310 AS v FROM a
  UNION ALL SELECT 'V311' AS feature, isFraud, V311 AS v FROM a
  UNION ALL SELECT 'V312' AS feature, isFraud, V312 AS v FROM a
  UNION ALL SELECT 'V313' AS feature, isFraud, V313 AS v FROM a
  UNION ALL SELECT 'V314' AS feature, isFraud, V314 AS v FROM a
  UNION ALL SELECT 'V315' AS feature, isFraud, V315 AS v FROM a
  UNION ALL SELECT 'V316' AS feature, isFraud, V316 AS v FROM a
  UNION ALL SELECT 'V317' AS feature, isFraud, V317 AS v FROM a
  UNION ALL SELECT 'V318' AS feature, isFraud, V318 AS v FROM a
  UNION ALL SELECT 'V319' AS feature, isFraud, V319 AS v FROM a
  UNION ALL SELECT 'V320' AS feature, isFraud, V320 AS v FROM a
  UNION ALL SELECT 'V321' AS feature, isFraud, V321 AS v FROM a),
cls AS (SELECT isFraud, count(*) / (SELECT count(*) FROM a) AS class_share FROM a GROUP BY 1),
cc AS (SELECT t.feature, isFraud, v, count(*) AS k FROM t JOIN f ON t.feature = f.feature WHERE v IS NOT NULL GROUP BY ALL),
e AS (SELECT feature, isFraud, v AS value, sum(k) OVER (PARTITION BY feature, isFraud ORDER BY v) / sum(k) OVER (PARTITION BY feature, isFraud) AS ecdf FROM cc)
SELECT e.feature, e.isFraud, value, ecdf, class_share, ks_d, ln_p FROM e JOIN cls ON e.isFraud = cls.isFraud JOIN f ON e.feature = f.feature
