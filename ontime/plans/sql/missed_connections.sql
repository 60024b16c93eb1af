WITH movements AS (
    -- include: ontime.plans last_movements
), pairs AS (
    SELECT inbound.*, onward.actual < inbound.actual + 30 * 60e6 AS is_missed
    FROM movements AS inbound
    JOIN movements AS onward ON onward.origin = inbound.dest AND onward.op_unique_carrier = inbound.op_unique_carrier
    WHERE inbound.event_type = 'ARRIVED' AND onward.event_type = 'DEPARTED' AND onward.flight_id <> inbound.flight_id
        AND onward.planned - inbound.planned BETWEEN 30 * 60e6 AND 180 * 60e6
)
SELECT
    dest AS airport,
    op_unique_carrier,
    count(*) AS connections,
    count(*) FILTER (is_missed) AS missed,
    100 * avg(is_missed::INT) AS missed_rate,
    count(DISTINCT flight_id) FILTER (is_missed) AS arrivals_affected
FROM pairs
GROUP BY dest, op_unique_carrier
