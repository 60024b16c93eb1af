SELECT
    flight_id,
    last(event_type ORDER BY event_time, event_id) AS status,
    max(event_time) AS status_time,
    last(delay_minutes ORDER BY event_time, event_id) FILTER (event_type = 'DEPARTED' AND NOT isnan(delay_minutes))
        AS dep_delay,
    last(delay_minutes ORDER BY event_time, event_id) FILTER (event_type = 'ARRIVED' AND NOT isnan(delay_minutes))
        AS arr_delay,
    coalesce(dep_delay > 15, false)::INT AS is_delayed
FROM flight_events
GROUP BY flight_id
