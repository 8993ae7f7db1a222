-- Files the ingest considers (.json or .txt in any letter case), with their ticker.
SELECT
  relative_path,
  regexp_replace(regexp_extract(relative_path, '[^/]*$'), '^(.+)\.[^.]*$', '\1') AS ticker,
  filesize_bytes
FROM payloads
WHERE regexp_matches(regexp_extract(relative_path, '[^/]*$'), '(?i)\.(json|txt)$')
