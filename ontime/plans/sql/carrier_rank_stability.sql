WITH means AS (
    SELECT
        op_unique_carrier,
        count(*) AS late_flights,
        avg(dep_delay) AS avg_dep_delay_min,
        if(count(*) >= 30, 1.96 * stddev_samp(dep_delay) / sqrt(count(*)), NULL) AS margin
    FROM (SELECT DISTINCT * FROM flights)
    WHERE dep_delay > 0 AND NOT isnan(dep_delay)
    GROUP BY op_unique_carrier
), intervals AS (
    SELECT * EXCLUDE (margin), avg_dep_delay_min - margin AS lower_bound, avg_dep_delay_min + margin AS upper_bound
    FROM means
)
SELECT
    *,
    row_number() OVER (ORDER BY avg_dep_delay_min DESC, op_unique_carrier NULLS FIRST) AS position,
    1 + (SELECT count(*) FROM intervals AS other WHERE other.lower_bound > own.upper_bound) AS first_position,
    count(*) OVER () - (SELECT count(*) FROM intervals AS other WHERE other.upper_bound < own.lower_bound)
        AS last_position
FROM intervals AS own
