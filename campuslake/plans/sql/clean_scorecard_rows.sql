-- Cleaned Scorecard rows: copies of a line once, deliveries with a data year, rows with a federal aid id.
SELECT * FROM (
  SELECT source_file, arrived_at, line_no,
    CAST((CASE WHEN regexp_extract(regexp_extract(source_file, '[^/]*$'), 'MERGED_?([0-9]{4})_[0-9]{2}_', 1) <> '' THEN CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), 'MERGED_?([0-9]{4})_[0-9]{2}_', 1) AS INT) + 1 END) AS INT) AS year,
    (CASE WHEN (CASE WHEN isfinite(TRY_CAST((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END) AS DOUBLE) END) IS NOT NULL THEN COALESCE(TRY_CAST(CASE WHEN regexp_full_match(trim((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END)), '[+-]?[0-9]+') THEN trim((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END)) END AS BIGINT), CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN unitid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unitid END) AS DOUBLE) END)) AS BIGINT)) END) AS unitid,
    (CASE WHEN (CASE WHEN isfinite(TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) END) IS NOT NULL THEN COALESCE(TRY_CAST(CASE WHEN regexp_full_match(trim((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END)), '[+-]?[0-9]+') THEN trim((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END)) END AS BIGINT), CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) END)) AS BIGINT)) END) AS opeid,
    (CASE WHEN instnm IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE instnm END) AS instnm,
    (CASE WHEN accredagency IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE accredagency END) AS accredagency,
    TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE)) AND TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) END)) AS INT) AS control,
    TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE)) AND TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) END)) AS INT) AS region,
    (CASE WHEN TRY_CAST((CASE WHEN main IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE main END) AS DOUBLE) = 1 THEN true WHEN TRY_CAST((CASE WHEN main IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE main END) AS DOUBLE) = 0 THEN false END) AS main,
    TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN numbranch IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE numbranch END) AS DOUBLE)) AND TRY_CAST((CASE WHEN numbranch IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE numbranch END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN numbranch IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE numbranch END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN numbranch IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE numbranch END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN numbranch IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE numbranch END) AS DOUBLE) END)) AS INT) AS numbranch,
    TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE)) AND TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) END)) AS INT) AS preddeg,
    TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE)) AND TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) END)) AS INT) AS highdeg,
    (CASE WHEN zip IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE zip END) AS zip,
    (CASE WHEN city IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE city END) AS city,
    (CASE WHEN addr IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE addr END) AS addr,
    (CASE WHEN (CASE WHEN isfinite(TRY_CAST((CASE WHEN cdr2 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr2 END) AS DOUBLE)) AND TRY_CAST((CASE WHEN cdr2 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr2 END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN cdr2 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr2 END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN cdr2 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr2 END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN cdr2 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr2 END) AS DOUBLE) END) IS NOT NULL THEN TRY_CAST(trim((CASE WHEN cdr2 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr2 END)) AS DECIMAL(20,10)) END) AS cdr2,
    (CASE WHEN (CASE WHEN isfinite(TRY_CAST((CASE WHEN cdr3 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr3 END) AS DOUBLE)) AND TRY_CAST((CASE WHEN cdr3 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr3 END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN cdr3 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr3 END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN cdr3 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr3 END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN cdr3 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr3 END) AS DOUBLE) END) IS NOT NULL THEN TRY_CAST(trim((CASE WHEN cdr3 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cdr3 END)) AS DECIMAL(20,10)) END) AS cdr3,
    (CASE WHEN isfinite(TRY_CAST((CASE WHEN dbrr5_fed_ug_rt IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dbrr5_fed_ug_rt END) AS DOUBLE)) AND TRY_CAST((CASE WHEN dbrr5_fed_ug_rt IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dbrr5_fed_ug_rt END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN dbrr5_fed_ug_rt IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dbrr5_fed_ug_rt END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN dbrr5_fed_ug_rt IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dbrr5_fed_ug_rt END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN dbrr5_fed_ug_rt IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dbrr5_fed_ug_rt END) AS DOUBLE) END) AS dbrr5_fed_ug_rt,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN ugnonds IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ugnonds END) AS DOUBLE)) AND TRY_CAST((CASE WHEN ugnonds IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ugnonds END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN ugnonds IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ugnonds END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN ugnonds IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ugnonds END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN ugnonds IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ugnonds END) AS DOUBLE) END), 0)) AS INT) AS ugnonds,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN grads IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grads END) AS DOUBLE)) AND TRY_CAST((CASE WHEN grads IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grads END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN grads IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grads END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN grads IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grads END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN grads IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grads END) AS DOUBLE) END), 0)) AS INT) AS grads,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN md_earn_wne_4yr IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE md_earn_wne_4yr END) AS DOUBLE)) AND TRY_CAST((CASE WHEN md_earn_wne_4yr IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE md_earn_wne_4yr END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN md_earn_wne_4yr IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE md_earn_wne_4yr END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN md_earn_wne_4yr IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE md_earn_wne_4yr END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN md_earn_wne_4yr IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE md_earn_wne_4yr END) AS DOUBLE) END), 0)) AS INT) AS md_earn_wne_4yr,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN avgfacsal IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE avgfacsal END) AS DOUBLE)) AND TRY_CAST((CASE WHEN avgfacsal IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE avgfacsal END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN avgfacsal IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE avgfacsal END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN avgfacsal IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE avgfacsal END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN avgfacsal IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE avgfacsal END) AS DOUBLE) END), 0)) AS INT) AS avgfacsal,
    (CASE WHEN isfinite(TRY_CAST((CASE WHEN adm_rate IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE adm_rate END) AS DOUBLE)) AND TRY_CAST((CASE WHEN adm_rate IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE adm_rate END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN adm_rate IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE adm_rate END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN adm_rate IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE adm_rate END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN adm_rate IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE adm_rate END) AS DOUBLE) END) AS adm_rate,
    (CASE WHEN admcon7 IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE admcon7 END) AS admcon7,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN satvrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satvrmid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN satvrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satvrmid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN satvrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satvrmid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN satvrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satvrmid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN satvrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satvrmid END) AS DOUBLE) END), 0)) AS INT) AS satvrmid,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN satmtmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satmtmid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN satmtmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satmtmid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN satmtmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satmtmid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN satmtmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satmtmid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN satmtmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satmtmid END) AS DOUBLE) END), 0)) AS INT) AS satmtmid,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN satwrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satwrmid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN satwrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satwrmid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN satwrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satwrmid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN satwrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satwrmid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN satwrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satwrmid END) AS DOUBLE) END), 0)) AS INT) AS satwrmid,
    CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN actcmmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE actcmmid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN actcmmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE actcmmid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN actcmmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE actcmmid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN actcmmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE actcmmid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN actcmmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE actcmmid END) AS DOUBLE) END), 0)) AS DOUBLE) AS actcmmid,
    CAST(CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN satvrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satvrmid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN satvrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satvrmid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN satvrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satvrmid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN satvrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satvrmid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN satvrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satvrmid END) AS DOUBLE) END), 0)) AS BIGINT) + CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN satmtmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satmtmid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN satmtmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satmtmid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN satmtmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satmtmid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN satmtmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satmtmid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN satmtmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satmtmid END) AS DOUBLE) END), 0)) AS BIGINT) + CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN satwrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satwrmid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN satwrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satwrmid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN satwrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satwrmid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN satwrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satwrmid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN satwrmid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satwrmid END) AS DOUBLE) END), 0)) AS BIGINT) AS INT) AS satcmmid,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN tuitionfee_in IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_in END) AS DOUBLE)) AND TRY_CAST((CASE WHEN tuitionfee_in IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_in END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN tuitionfee_in IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_in END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN tuitionfee_in IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_in END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN tuitionfee_in IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_in END) AS DOUBLE) END), 0)) AS INT) AS tuitionfee_in,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN tuitionfee_out IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_out END) AS DOUBLE)) AND TRY_CAST((CASE WHEN tuitionfee_out IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_out END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN tuitionfee_out IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_out END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN tuitionfee_out IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_out END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN tuitionfee_out IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_out END) AS DOUBLE) END), 0)) AS INT) AS tuitionfee_out,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN tuitionfee_prog IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_prog END) AS DOUBLE)) AND TRY_CAST((CASE WHEN tuitionfee_prog IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_prog END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN tuitionfee_prog IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_prog END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN tuitionfee_prog IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_prog END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN tuitionfee_prog IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitionfee_prog END) AS DOUBLE) END), 0)) AS INT) AS tuitionfee_prog,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN tuitfte IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitfte END) AS DOUBLE)) AND TRY_CAST((CASE WHEN tuitfte IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitfte END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN tuitfte IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitfte END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN tuitfte IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitfte END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN tuitfte IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tuitfte END) AS DOUBLE) END), 0)) AS INT) AS tuitfte,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN costt4_a IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE costt4_a END) AS DOUBLE)) AND TRY_CAST((CASE WHEN costt4_a IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE costt4_a END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN costt4_a IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE costt4_a END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN costt4_a IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE costt4_a END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN costt4_a IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE costt4_a END) AS DOUBLE) END), 0)) AS INT) AS costt4_a,
    TRY_CAST(trunc(COALESCE((CASE WHEN isfinite(TRY_CAST((CASE WHEN costt4_p IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE costt4_p END) AS DOUBLE)) AND TRY_CAST((CASE WHEN costt4_p IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE costt4_p END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN costt4_p IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE costt4_p END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN costt4_p IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE costt4_p END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN costt4_p IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE costt4_p END) AS DOUBLE) END), 0)) AS INT) AS costt4_p
  FROM (SELECT DISTINCT ON (source_file, arrived_at, line_no) * FROM scorecard_extract)
) WHERE year IS NOT NULL AND opeid IS NOT NULL
