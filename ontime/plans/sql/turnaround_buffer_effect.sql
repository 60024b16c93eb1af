WITH legs AS (
    -- include: ontime.plans aircraft_legs
), timed AS (
    SELECT *, dep_hour * 60 + crs_dep_time % 100 AS leaves_at
    FROM legs
    WHERE crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
), turnarounds AS (
    SELECT
        outbound.leaves_at::BIGINT - inbound.leaves_at - inbound.air_time AS buffer,
        inbound.arr_delay > 15 AS came_late,
        outbound.is_delayed,
        inbound.arr_delay - greatest(least(inbound.arr_delay, outbound.dep_delay), 0) AS absorbed
    FROM timed AS outbound
    JOIN timed AS inbound USING (tail_num, fl_day)
    WHERE inbound.leg_number = outbound.leg_number - 1 AND inbound.dest = outbound.origin AND inbound.air_time > 0
)
SELECT
    (floor(buffer / 15) * 15)::BIGINT AS buffer_minutes,
    count(*) AS turnarounds,
    count(*) FILTER (came_late) AS delayed_inbounds,
    100 * avg(is_delayed::INT) FILTER (came_late) AS rate_after_delayed,
    100 * avg(is_delayed::INT) FILTER (NOT came_late) AS rate_after_punctual,
    avg(absorbed) FILTER (came_late) AS avg_minutes_absorbed
FROM turnarounds
GROUP BY buffer_minutes
