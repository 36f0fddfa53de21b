SELECT artist_id, min(year) AS first_year, max(year) AS last_year, count(*) AS tracks,
       count(DISTINCT year) AS years
FROM songs WHERE artist_id IS NOT NULL AND year <> 0
GROUP BY artist_id
