WITH imputed AS (
    -- include: ontime.plans imputed_flights
), months AS (
    SELECT
        op_unique_carrier,
        month_start,
        count(*) AS flights,
        count(*) FILTER (is_delayed) AS delayed,
        100 * delayed / count(*) AS delay_rate,
        avg(dep_delay) AS avg_dep_delay
    FROM imputed
    GROUP BY op_unique_carrier, month_start
)
SELECT months.*, months.delay_rate - previous.delay_rate AS rate_change
FROM months
LEFT JOIN months AS previous
    ON previous.op_unique_carrier IS NOT DISTINCT FROM months.op_unique_carrier
    AND previous.month_start = months.month_start - INTERVAL 1 MONTH
