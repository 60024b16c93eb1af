WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT
    op_unique_carrier,
    (row_number() OVER (PARTITION BY op_unique_carrier ORDER BY sum(dep_delay) DESC, origin, dest))::INT AS position,
    origin,
    dest,
    count(*) AS late_flights,
    sum(dep_delay) AS late_minutes,
    avg(dep_delay) AS avg_dep_delay_min,
    100 * sum(dep_delay) / sum(sum(dep_delay)) OVER (PARTITION BY op_unique_carrier) AS minutes_share
FROM imputed
WHERE has_codes AND dep_delay > 0
GROUP BY op_unique_carrier, origin, dest
QUALIFY position <= 10
