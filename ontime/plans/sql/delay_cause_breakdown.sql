WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT
    primary_delay_cause,
    sum(max_delay_min) AS total_delay_minutes,
    100 * total_delay_minutes / nullif(sum(sum(max_delay_min)) OVER (), 0) AS percentage
FROM imputed
WHERE is_delayed
GROUP BY primary_delay_cause
ORDER BY total_delay_minutes DESC, primary_delay_cause
