WITH imputed AS (
    -- include: ontime.plans imputed_flights
), causes AS (
    SELECT
        op_unique_carrier,
        primary_delay_cause,
        unnest(['Carrier', 'Weather', 'NAS (System)', 'Security', 'Late Aircraft']) AS cause,
        unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS minutes
    FROM imputed
    WHERE is_delayed
)
SELECT
    op_unique_carrier,
    cause,
    count(*) FILTER (minutes > 0) AS flights_affected,
    sum(minutes) AS all_minutes,
    sum(if(cause = primary_delay_cause, minutes, 0)) AS primary_minutes,
    100 * all_minutes / nullif(sum(sum(minutes)) OVER (PARTITION BY op_unique_carrier), 0) AS percentage
FROM causes
GROUP BY op_unique_carrier, cause
