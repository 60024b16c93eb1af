WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT
    grouping(op_unique_carrier, origin, fl_month)::INT AS rolled_up,
    op_unique_carrier,
    origin,
    fl_month,
    count(*) AS flights,
    count(*) FILTER (is_delayed) AS delayed,
    100 * delayed / count(*) AS delay_rate,
    avg(dep_delay) AS avg_dep_delay
FROM imputed
GROUP BY CUBE (op_unique_carrier, origin, fl_month)
HAVING count(*) > 0
