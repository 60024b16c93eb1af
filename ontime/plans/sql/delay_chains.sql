WITH legs AS (
    -- include: ontime.plans aircraft_legs
), linked AS (
    SELECT *, coalesce(late_aircraft_delay > 0 AND origin = lag(dest) OVER rotation, false) AS is_knock_on
    FROM legs
    WINDOW rotation AS (PARTITION BY tail_num, fl_day ORDER BY leg_number)
), chained AS (
    SELECT *, sum((NOT is_knock_on)::INT) OVER rotation AS chain_number
    FROM linked
    WINDOW rotation AS (PARTITION BY tail_num, fl_day ORDER BY leg_number ROWS UNBOUNDED PRECEDING)
)
SELECT
    arg_min(flight_id, leg_number) AS root_flight_id,
    arg_max(flight_id, leg_number) AS last_flight_id,
    arg_min(if(max_delay_min > 0, primary_delay_cause, 'Other/Unknown'), leg_number) AS root_cause,
    count(*) - 1 AS knock_on_flights,
    sum(late_aircraft_delay) FILTER (is_knock_on) AS knock_on_minutes
FROM chained
GROUP BY tail_num, fl_day, chain_number
HAVING count(*) > 1
