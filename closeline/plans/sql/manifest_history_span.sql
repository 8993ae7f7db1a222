-- Calendar days from first to last date of every has_data manifest line.
WITH typed AS (
  SELECT
    ticker, relative_path, status,
    CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_date AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_date AS DATE) END AS end_date
  FROM manifest_csv
)
SELECT ticker, relative_path, start_date, end_date, CAST(date_diff('day', start_date, end_date) AS INTEGER) AS span_days
FROM typed
WHERE status = 'has_data'
