WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT
    month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY avg(dep_delay) DESC, op_unique_carrier NULLS FIRST))::INT
        AS position,
    op_unique_carrier,
    avg(dep_delay) AS avg_dep_delay_min,
    count(*) AS total_delayed_flights
FROM imputed
WHERE dep_delay > 0
GROUP BY month_start, op_unique_carrier
QUALIFY position <= 10
