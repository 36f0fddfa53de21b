WITH s AS (SELECT row_number() OVER () AS rid, year, artist_terms FROM songs WHERE year <> 0),
per_year AS (SELECT year, count(*) AS n FROM s GROUP BY year),
carried AS (SELECT year, term, count(*) AS tracks
            FROM (SELECT DISTINCT rid, year, unnest(artist_terms) AS term FROM s)
            WHERE term IS NOT NULL GROUP BY year, term)
SELECT c.year, c.term, c.tracks, c.tracks / p.n AS share
FROM carried c JOIN per_year p USING (year)
