-- Distinct tickers with at least one universe line flagged yes, ignoring letter case.
WITH typed AS (
  SELECT
    ticker, relative_path, status,
    CASE WHEN "rows" IS NULL OR trim("rows") = '' THEN 0 ELSE TRY_CAST("rows" AS BIGINT) END AS "rows",
    CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_date AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_date AS DATE) END AS end_date
  FROM manifest_csv
),
lines AS (SELECT * FROM typed WHERE status = 'has_data')
, universe AS (
  SELECT ticker,
    CASE WHEN "rows" >= 100 AND coalesce(start_date <= DATE '2018-01-01', false) THEN 'yes' ELSE 'no' END AS include
  FROM lines
)
SELECT DISTINCT ticker FROM universe WHERE lower(include) = 'yes'
