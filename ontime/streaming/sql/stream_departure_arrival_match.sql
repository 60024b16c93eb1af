WITH timely AS (
    -- include: ontime.streaming timely_messages
)
SELECT
    departure.flight_id,
    departure.event_id AS departure_event_id,
    arrival.event_id AS arrival_event_id,
    (epoch_us(arrival.event_time) - epoch_us(departure.event_time)) / 60e6 AS elapsed_minutes,
    departure.delay_minutes - arrival.delay_minutes AS minutes_recovered
FROM (SELECT * FROM timely WHERE event_type = 'DEPARTED') AS departure
LEFT JOIN (SELECT * FROM timely WHERE event_type = 'ARRIVED') AS arrival
    ON arrival.flight_id = departure.flight_id
    AND arrival.event_time BETWEEN departure.event_time AND departure.event_time + INTERVAL 12 HOURS
