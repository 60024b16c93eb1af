-- Each movement message once, unless it was received more than two hours before or after it happened.
SELECT DISTINCT
    event_id,
    flight_id,
    event_type,
    event_time,
    origin,
    if(NOT isnan(delay_minutes), delay_minutes, NULL) AS delay_minutes
FROM flight_events
WHERE received_at BETWEEN event_time - INTERVAL 2 HOURS AND event_time + INTERVAL 2 HOURS
