WITH t AS (SELECT DISTINCT artist_id, term
           FROM (SELECT artist_id, unnest(artist_terms) AS term FROM songs WHERE artist_id IS NOT NULL)
           WHERE term IS NOT NULL),
c AS (SELECT a.term AS term_a, b.term AS term_b, count(*) AS n
      FROM t a JOIN t b ON a.artist_id = b.artist_id AND a.term < b.term
      GROUP BY a.term, b.term),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, term_a, term_b) AS INTEGER) AS rank,
             term_a, term_b, n, 100.0e0 * n / (SELECT sum(n) FROM c) AS pct FROM c)
SELECT * FROM r WHERE rank <= 50
