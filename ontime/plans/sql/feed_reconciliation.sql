WITH imputed AS (
    -- include: ontime.plans imputed_flights
), status AS (
    -- include: ontime.streaming stream_flight_status
), heard AS (
    SELECT flight_id, first_heard, dep_delay AS live_dep_delay, arr_delay AS live_arr_delay
    FROM (SELECT flight_id, min(event_time)::DATE AS first_heard FROM flight_events GROUP BY flight_id)
    JOIN status USING (flight_id)
), reported AS (
    SELECT DISTINCT
        flight_id, fl_day AS reported_day, cancellation_code IS NULL AS flew, known_dep_delay, known_arr_delay
    FROM imputed
    WHERE flight_id IN (SELECT flight_id FROM flight_events)
        OR fl_day BETWEEN (SELECT min(event_time)::DATE FROM flight_events)
        AND (SELECT max(event_time)::DATE FROM flight_events)
)
SELECT
    coalesce(reported_day, first_heard) AS fl_day,
    count(reported_day) AS flights,
    count(*) - count(first_heard) AS silent_flights,
    count(known_dep_delay) FILTER (flew AND live_dep_delay IS NULL) AS missing_departures,
    count(known_arr_delay) FILTER (flew AND live_arr_delay IS NULL) AS missing_arrivals,
    count(*) FILTER (flew AND abs(known_dep_delay - live_dep_delay) > 1) AS differing_delays,
    count(*) - count(reported_day) AS unknown_flights
FROM reported
FULL JOIN heard USING (flight_id)
GROUP BY fl_day
