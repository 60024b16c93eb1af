WITH legs AS (
    -- include: ontime.plans aircraft_legs
)
SELECT
    leg.flight_id,
    inbound.flight_id AS previous_flight_id,
    inbound.arr_delay AS inbound_arr_delay,
    leg.dep_delay,
    leg.late_aircraft_delay,
    greatest(0, least(inbound.arr_delay, leg.dep_delay)) AS carried_minutes
FROM legs AS leg
JOIN legs AS inbound
    ON inbound.tail_num = leg.tail_num AND inbound.fl_day = leg.fl_day AND inbound.leg_number = leg.leg_number - 1
WHERE inbound.dest = leg.origin
