WITH f AS (SELECT path, modification_time, length FROM track_files
           WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.h5'
             AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
             AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
             AND length > 0),
ing AS (SELECT * FROM ingest_ledger WHERE outcome = 'ingested')
SELECT path, modification_time, length,
       CASE WHEN EXISTS (SELECT 1 FROM ing WHERE ing.path = f.path) THEN 'changed' ELSE 'new' END AS status
FROM f
WHERE NOT EXISTS (SELECT 1 FROM ing WHERE ing.path = f.path
                  AND ing.modification_time = f.modification_time AND ing.length = f.length)
