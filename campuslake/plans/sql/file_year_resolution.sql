-- Data year of every delivered file by its feed's naming rule.
SELECT feed, source_file, file_name, data_year, data_year IS NOT NULL AS loadable FROM (
  SELECT DISTINCT 'scorecard' AS feed, source_file, regexp_extract(source_file, '[^/]*$') AS file_name,
    CASE WHEN regexp_extract(regexp_extract(source_file, '[^/]*$'), 'MERGED_?([0-9]{4})_[0-9]{2}_', 1) <> ''
      THEN CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), 'MERGED_?([0-9]{4})_[0-9]{2}_', 1) AS INT) + 1 END AS data_year
  FROM scorecard_extract
  UNION ALL
  SELECT DISTINCT 'ipeds', source_file, regexp_extract(source_file, '[^/]*$'),
    CASE WHEN regexp_extract(regexp_extract(source_file, '[^/]*$'), '([0-9]{4})', 1) <> ''
      THEN CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '([0-9]{4})', 1) AS INT) END
  FROM ipeds_lines
)
