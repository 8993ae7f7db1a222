-- The given manifest's text fields typed: blank or null counts are 0, dates must be
-- exact yyyy-MM-dd calendar dates, sizes are the integer they spell.
SELECT
  ticker,
  relative_path,
  status,
  CASE WHEN "rows" IS NULL OR trim("rows") = '' THEN 0 ELSE TRY_CAST("rows" AS BIGINT) END AS "rows",
  CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_date AS DATE) END AS start_date,
  CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_date AS DATE) END AS end_date,
  TRY_CAST(filesize_bytes AS BIGINT) AS filesize_bytes
FROM manifest_csv
