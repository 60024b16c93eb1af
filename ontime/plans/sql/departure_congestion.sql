WITH imputed AS (
    -- include: ontime.plans imputed_flights
), departures AS (
    SELECT DISTINCT
        flight_id, origin, is_delayed, fl_day + to_hours(dep_hour) + to_minutes(crs_dep_time % 100) AS planned
    FROM imputed
    WHERE origin IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
), crowded AS (
    SELECT *, count(*) OVER nearby - 1 AS nearby_departures
    FROM departures
    WINDOW nearby AS (
        PARTITION BY origin ORDER BY planned
        RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 30 MINUTES FOLLOWING
    )
)
SELECT
    origin,
    nearby_departures,
    count(*) AS flights,
    count(*) FILTER (is_delayed) AS delayed,
    100 * delayed / count(*) AS delay_rate
FROM crowded
GROUP BY origin, nearby_departures
