WITH v AS (SELECT year, CASE WHEN NOT isnan(duration) THEN duration END AS d
           FROM songs WHERE year <> 0)
SELECT year, count(d) AS n, min(d) AS min_duration, quantile_cont(d, 0.25) AS p25,
       quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.75) AS p75, max(d) AS max_duration
FROM v GROUP BY year
