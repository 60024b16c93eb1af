WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT flight_id, dep_delay, max_delay_min, primary_delay_cause
FROM imputed
WHERE is_delayed
