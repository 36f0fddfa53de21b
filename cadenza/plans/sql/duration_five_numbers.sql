SELECT year,
       CASE WHEN bool_or(isnan(duration)) THEN 'NaN'::DOUBLE ELSE min(duration) END AS min_duration,
       CASE WHEN bool_or(isnan(duration)) THEN 'NaN'::DOUBLE ELSE quantile_cont(duration, 0.25) END AS p25,
       CASE WHEN bool_or(isnan(duration)) THEN 'NaN'::DOUBLE ELSE quantile_cont(duration, 0.5) END AS p50,
       CASE WHEN bool_or(isnan(duration)) THEN 'NaN'::DOUBLE ELSE quantile_cont(duration, 0.75) END AS p75,
       CASE WHEN bool_or(isnan(duration)) THEN 'NaN'::DOUBLE ELSE max(duration) END AS max_duration
FROM songs WHERE year <> 0 GROUP BY year
