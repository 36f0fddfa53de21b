SELECT track_id, count(*) AS rows, count(DISTINCT ingested_at) AS versions
FROM songs GROUP BY track_id HAVING count(*) > 1
