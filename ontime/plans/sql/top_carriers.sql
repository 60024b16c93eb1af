WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT op_unique_carrier, avg(dep_delay) AS avg_dep_delay_min, count(*) AS total_delayed_flights
FROM imputed
WHERE dep_delay > 0
GROUP BY op_unique_carrier
ORDER BY avg_dep_delay_min DESC, op_unique_carrier NULLS FIRST
LIMIT 10
