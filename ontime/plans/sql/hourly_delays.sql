WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT dep_hour, count(*) AS delay_count
FROM imputed
WHERE is_delayed
GROUP BY dep_hour
ORDER BY dep_hour NULLS FIRST
