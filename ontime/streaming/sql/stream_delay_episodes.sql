WITH timely AS (
    -- include: ontime.streaming timely_messages
), gaps AS (
    SELECT
        *,
        event_time > lag(event_time) OVER (PARTITION BY origin ORDER BY event_time) + INTERVAL 60 MINUTES AS is_new
    FROM timely
    WHERE event_type = 'DEPARTED' AND origin IS NOT NULL AND delay_minutes > 15
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY origin ORDER BY event_time) AS episode FROM gaps
)
SELECT
    origin,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    count(*) AS departures,
    sum(delay_minutes) AS total_delay_minutes,
    max(delay_minutes) AS max_delay_minutes
FROM numbered
GROUP BY origin, episode
