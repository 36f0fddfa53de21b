WITH r AS (SELECT DISTINCT rid, artist_id, term
           FROM (SELECT row_number() OVER () AS rid, artist_id, unnest(artist_terms) AS term FROM songs)
           WHERE term IS NOT NULL)
SELECT term, count(DISTINCT artist_id) AS artists, count(*) AS tracks
FROM r GROUP BY term HAVING count(DISTINCT artist_id) > 0
