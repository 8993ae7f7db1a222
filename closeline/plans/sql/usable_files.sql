-- Raw files the given manifest marks exactly has_data, each once, with the greatest
-- matching manifest ticker.
WITH lines AS (
  SELECT relative_path, max(ticker) AS manifest_ticker
  FROM manifest_csv WHERE status = 'has_data' GROUP BY relative_path
)
SELECT p.relative_path, l.manifest_ticker, p.modified_at, p.filesize_bytes
FROM payloads p JOIN lines l ON p.relative_path = l.relative_path
