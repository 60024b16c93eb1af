WITH imputed AS (
    -- include: ontime.plans imputed_flights
), daily AS (
    SELECT origin, fl_day, count(*) AS flights, sum(dep_delay) AS minutes FROM imputed WHERE has_codes GROUP BY ALL
), history AS (
    SELECT
        daily.origin,
        daily.fl_day,
        coalesce(sum(earlier.flights), 0)::BIGINT AS history_flights,
        sum(earlier.minutes) / sum(earlier.flights) AS history_avg_delay
    FROM daily
    LEFT JOIN daily AS earlier ON earlier.origin = daily.origin AND earlier.fl_day < daily.fl_day
    GROUP BY daily.origin, daily.fl_day
)
SELECT DISTINCT flight_id, origin, fl_day, history_flights, history_avg_delay
FROM imputed
JOIN history USING (origin, fl_day)
WHERE has_codes
