WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT
    op_unique_carrier,
    distance_group,
    count(*) AS flights,
    if(count(DISTINCT dep_delay) > 1 AND count(DISTINCT arr_delay) > 1, corr(dep_delay, arr_delay), NULL)
        AS correlation,
    avg(dep_delay - arr_delay) AS avg_minutes_recovered,
    count(*) FILTER (dep_delay > 15 AND arr_delay <= 15) AS recovered
FROM imputed
WHERE known_dep_delay IS NOT NULL AND known_arr_delay IS NOT NULL
GROUP BY op_unique_carrier, distance_group
