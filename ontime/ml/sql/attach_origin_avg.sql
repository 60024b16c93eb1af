WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT
    flight_id,
    origin,
    dest,
    op_unique_carrier,
    distance,
    dep_hour,
    fl_month,
    avg(dep_delay) OVER (PARTITION BY origin) AS avg_delay_origin,
    is_delayed::INT AS is_delayed
FROM imputed
WHERE has_codes
