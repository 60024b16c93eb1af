WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT origin, count(*) AS flights, avg(dep_delay) AS avg_delay_origin
FROM imputed
WHERE has_codes
GROUP BY origin
