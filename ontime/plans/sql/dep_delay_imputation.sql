WITH imputed AS (
    -- include: ontime.plans imputed_flights
), lines AS (
    SELECT
        op_unique_carrier,
        regr_slope(dep_delay, arr_delay) AS slope,
        regr_intercept(dep_delay, arr_delay) AS intercept
    FROM imputed
    WHERE known_dep_delay IS NOT NULL AND known_arr_delay IS NOT NULL
    GROUP BY op_unique_carrier
    HAVING count(DISTINCT arr_delay) > 1
)
SELECT DISTINCT
    flight_id,
    coalesce(intercept + slope * known_arr_delay, 0) AS imputed_dep_delay,
    if(slope IS NULL OR known_arr_delay IS NULL, 'zero', 'regression') AS method
FROM imputed
LEFT JOIN lines ON lines.op_unique_carrier IS NOT DISTINCT FROM imputed.op_unique_carrier
WHERE known_dep_delay IS NULL AND cancellation_code IS NULL
