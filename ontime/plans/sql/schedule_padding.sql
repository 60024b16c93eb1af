WITH movements AS (
    -- include: ontime.plans last_movements
), flown AS (
    SELECT DISTINCT
        flights.flight_id, flights.op_unique_carrier, flights.origin, flights.dest,
        arrival.actual - departure.actual AS actual,
        arrival.planned - departure.planned AS planned,
        arrival.delay_minutes
    FROM flights
    JOIN movements AS departure ON departure.flight_id = flights.flight_id AND departure.event_type = 'DEPARTED'
    JOIN movements AS arrival ON arrival.flight_id = flights.flight_id AND arrival.event_type = 'ARRIVED'
    WHERE flights.op_unique_carrier IS NOT NULL
        AND arrival.actual > departure.actual AND arrival.planned > departure.planned
), routes AS (
    SELECT origin, dest, list_sort(list(actual))[(count(*) + 9) // 10] AS unimpeded FROM flown GROUP BY origin, dest
)
SELECT
    op_unique_carrier,
    origin,
    dest,
    count(*) AS flights,
    avg(planned) / 60e6 AS avg_planned_minutes,
    avg(actual) / 60e6 AS avg_actual_minutes,
    min(unimpeded) / 60e6 AS unimpeded_minutes,
    avg(planned - unimpeded) / 60e6 AS avg_padding_minutes,
    count(*) FILTER (delay_minutes <= 15 AND delay_minutes * 60e6 + planned - unimpeded > 15 * 60e6) AS hidden_late
FROM flown
JOIN routes USING (origin, dest)
GROUP BY op_unique_carrier, origin, dest
