SELECT artist_id, count(*) AS rows, count(DISTINCT artist_name) AS names,
       count(DISTINCT artist_hotttnesss) AS hotttnesss_values,
       count(DISTINCT artist_familiarity) AS familiarity_values
FROM songs WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING count(DISTINCT artist_name) > 1 OR count(DISTINCT artist_hotttnesss) > 1
    OR count(DISTINCT artist_familiarity) > 1
