WITH t AS (SELECT DISTINCT artist_id, term
           FROM (SELECT artist_id, unnest(artist_terms) AS term FROM songs WHERE artist_id IS NOT NULL)
           WHERE term IS NOT NULL),
k AS (SELECT artist_id, count(*) AS k FROM t GROUP BY artist_id)
SELECT CAST(coalesce((SELECT sum(k * (k - 1) / 2) FROM k), 0) AS BIGINT) AS total,
       (SELECT count(DISTINCT artist_id) FROM songs) AS artists
