WITH outcomes AS (
    SELECT
        op_unique_carrier,
        date_trunc('month', fl_date)::DATE AS month_start,
        cancellation_code,
        coalesce(dep_delay > 15 AND NOT isnan(dep_delay), false) AS is_delayed,
        cancellation_code IS NULL AND dep_delay IS NOT NULL AND arr_delay IS NULL AS is_diverted
    FROM flights
)
SELECT
    op_unique_carrier,
    month_start,
    count(*) AS flights,
    count(cancellation_code) AS cancelled,
    count(*) FILTER (cancellation_code = 'A') AS cancelled_by_carrier,
    count(*) FILTER (cancellation_code = 'B') AS cancelled_by_weather,
    count(*) FILTER (cancellation_code = 'C') AS cancelled_by_air_system,
    count(*) FILTER (cancellation_code = 'D') AS cancelled_by_security,
    count(*) FILTER (is_diverted) AS diverted,
    100 * avg(is_delayed::INT) AS delay_rate,
    100 * avg((is_delayed OR is_diverted OR cancellation_code IS NOT NULL)::INT) AS disruption_rate
FROM outcomes
GROUP BY op_unique_carrier, month_start
