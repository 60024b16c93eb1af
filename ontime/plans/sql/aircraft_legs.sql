-- The flown legs, numbered within their aircraft's day.
WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT *, (row_number() OVER (PARTITION BY tail_num, fl_day ORDER BY crs_dep_time, flight_id))::INT AS leg_number
FROM (SELECT DISTINCT * FROM imputed)
WHERE tail_num IS NOT NULL AND crs_dep_time IS NOT NULL AND cancellation_code IS NULL
