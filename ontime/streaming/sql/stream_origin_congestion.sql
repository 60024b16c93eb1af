WITH timely AS (
    -- include: ontime.streaming timely_messages
), windowed AS (
    SELECT origin, date_trunc('hour', event_time) - to_hours(unnest([0, 1, 2])) AS window_start, delay_minutes
    FROM timely
    WHERE event_type = 'DEPARTED' AND origin IS NOT NULL
)
SELECT
    origin,
    window_start,
    count(*) AS departures,
    count(*) FILTER (delay_minutes > 15) AS delayed,
    avg(coalesce(delay_minutes, 0)) AS avg_delay
FROM windowed
GROUP BY origin, window_start
