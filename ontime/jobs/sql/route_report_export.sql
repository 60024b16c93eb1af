WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT
    origin,
    dest,
    op_unique_carrier,
    month_start,
    count(*) AS flights,
    count(*) FILTER (is_delayed) AS delayed,
    avg(dep_delay) AS avg_dep_delay
FROM imputed
WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest, op_unique_carrier, month_start
