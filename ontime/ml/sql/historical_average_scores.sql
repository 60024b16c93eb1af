-- The flights of October to December, scored by their origin's mean delay at that hour in the earlier months.
WITH imputed AS (
    -- include: ontime.plans imputed_flights
), kept AS (
    SELECT * FROM imputed WHERE has_codes AND crs_dep_time IS NOT NULL
), slots AS (
    SELECT origin, dep_hour, avg(dep_delay) AS mean FROM kept WHERE fl_month <= 9 GROUP BY origin, dep_hour
)
SELECT fl_month, is_delayed, coalesce(mean, (SELECT avg(dep_delay) FROM kept WHERE fl_month <= 9)) AS score
FROM kept
LEFT JOIN slots USING (origin, dep_hour)
WHERE fl_month > 9
