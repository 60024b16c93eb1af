WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT
    dep_hour,
    count(*) AS flights,
    count(*) FILTER (is_delayed) AS delayed,
    100 * delayed / count(*) AS delay_rate,
    avg(dep_delay) FILTER (is_delayed) AS avg_delay_min,
    (list(dep_delay ORDER BY dep_delay) FILTER (is_delayed))[(delayed + 1) // 2] AS median_delay_min
FROM imputed
GROUP BY dep_hour
