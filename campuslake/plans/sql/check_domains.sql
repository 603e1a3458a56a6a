-- Scorecard rows kept by cleaning whose coded cells fall outside their allowed values, with the raw text.
WITH kept AS (
  SELECT * FROM (SELECT DISTINCT ON (source_file, arrived_at, line_no) * FROM scorecard_extract)
  WHERE (CASE WHEN regexp_extract(regexp_extract(source_file, '[^/]*$'), 'MERGED_?([0-9]{4})_[0-9]{2}_', 1) <> '' THEN CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), 'MERGED_?([0-9]{4})_[0-9]{2}_', 1) AS INT) + 1 END) IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE)) AND TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN opeid IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE opeid END) AS DOUBLE) END) IS NOT NULL
)
SELECT source_file, arrived_at, line_no, 'control' AS column_name, control AS raw_value FROM kept WHERE TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE)) AND TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) END)) AS INT) IS NOT NULL AND NOT (TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE)) AND TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN control IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE control END) AS DOUBLE) END)) AS INT) BETWEEN 1 AND 3)
UNION ALL
SELECT source_file, arrived_at, line_no, 'region' AS column_name, region AS raw_value FROM kept WHERE TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE)) AND TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) END)) AS INT) IS NOT NULL AND NOT (TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE)) AND TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN region IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END) AS DOUBLE) END)) AS INT) BETWEEN 0 AND 9)
UNION ALL
SELECT source_file, arrived_at, line_no, 'preddeg' AS column_name, preddeg AS raw_value FROM kept WHERE TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE)) AND TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) END)) AS INT) IS NOT NULL AND NOT (TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE)) AND TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN preddeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE preddeg END) AS DOUBLE) END)) AS INT) BETWEEN 0 AND 4)
UNION ALL
SELECT source_file, arrived_at, line_no, 'highdeg' AS column_name, highdeg AS raw_value FROM kept WHERE TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE)) AND TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) END)) AS INT) IS NOT NULL AND NOT (TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE)) AND TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) < 9223372036854775808.0 AND TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) <> -999 THEN TRY_CAST((CASE WHEN highdeg IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE highdeg END) AS DOUBLE) END)) AS INT) BETWEEN 0 AND 4)
UNION ALL
SELECT source_file, arrived_at, line_no, 'main' AS column_name, main AS raw_value FROM kept WHERE (CASE WHEN main IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE main END) IS NOT NULL AND COALESCE(TRY_CAST((CASE WHEN main IN ('', ' ', 'PrivacySuppressed', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE main END) AS DOUBLE) NOT IN (0, 1), true)
