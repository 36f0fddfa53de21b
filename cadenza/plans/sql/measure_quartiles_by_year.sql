WITH long AS (
  SELECT year, measure, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM (SELECT year, duration, loudness, tempo, artist_hotttnesss, artist_familiarity
        FROM songs WHERE year <> 0)
  UNPIVOT INCLUDE NULLS (value FOR measure IN
    (duration, loudness, tempo, artist_hotttnesss, artist_familiarity)))
SELECT year, measure, count(value) AS n, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM long GROUP BY year, measure
