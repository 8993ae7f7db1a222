-- Each selection rule on its own per has_data line (100 records, first date by
-- 2018-01-01, span of 365 days unless a date is missing) and the combined flag.
WITH typed AS (
  SELECT
    ticker, relative_path, status,
    CASE WHEN "rows" IS NULL OR trim("rows") = '' THEN 0 ELSE TRY_CAST("rows" AS BIGINT) END AS "rows",
    CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_date AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_date AS DATE) END AS end_date
  FROM manifest_csv
),
lines AS (SELECT * FROM typed WHERE status = 'has_data')
SELECT ticker, relative_path, "rows",
  coalesce("rows" >= 100, false) AS rule_rows,
  coalesce(start_date <= DATE '2018-01-01', false) AS rule_start,
  coalesce(date_diff('day', start_date, end_date) >= 365, true) AS rule_span,
  CASE WHEN coalesce("rows" >= 100, false) AND coalesce(start_date <= DATE '2018-01-01', false)
            AND coalesce(date_diff('day', start_date, end_date) >= 365, true) THEN 'yes' ELSE 'no' END AS include
FROM lines
