-- Each flight's latest departure and arrival that give a delay, with their times in microseconds.
SELECT *, epoch_us(event_time) AS actual, epoch_us(event_time) - delay_minutes * 60e6 AS planned
FROM flight_events
WHERE event_type IN ('DEPARTED', 'ARRIVED') AND NOT isnan(delay_minutes)
QUALIFY row_number() OVER (PARTITION BY flight_id, event_type ORDER BY event_time DESC, event_id DESC) = 1
