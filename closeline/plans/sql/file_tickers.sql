-- Each scanned file's name and the ticker it holds: the name minus its last extension.
SELECT
  relative_path,
  regexp_extract(relative_path, '[^/]*$') AS file_name,
  regexp_replace(regexp_extract(relative_path, '[^/]*$'), '^(.+)\.[^.]*$', '\1') AS ticker
FROM payloads
WHERE regexp_matches(regexp_extract(relative_path, '[^/]*$'), '(?i)\.(json|txt)$')
