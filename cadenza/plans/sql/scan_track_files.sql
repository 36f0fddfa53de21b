SELECT path, length, modification_time FROM track_files
WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.h5'
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
  AND length > 0
