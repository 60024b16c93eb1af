WITH usual AS (
    -- include: ontime.plans origin_avg_delay
)
SELECT
    flight_id,
    event_id,
    received_at,
    origin,
    delay_minutes,
    avg_delay_origin,
    delay_minutes - avg_delay_origin AS excess_minutes
FROM flight_events
LEFT JOIN usual USING (origin)
WHERE event_type IN ('ESTIMATE', 'DEPARTED') AND if(NOT isnan(delay_minutes), delay_minutes, NULL) > 15
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY received_at, event_id) = 1
