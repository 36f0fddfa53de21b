WITH t AS (SELECT DISTINCT artist_id, term
           FROM (SELECT artist_id, unnest(artist_terms) AS term FROM songs WHERE artist_id IS NOT NULL)
           WHERE term IS NOT NULL)
SELECT a.artist_id, a.term AS term_a, b.term AS term_b
FROM t a JOIN t b ON a.artist_id = b.artist_id AND a.term < b.term
