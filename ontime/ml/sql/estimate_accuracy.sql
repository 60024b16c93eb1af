WITH imputed AS (
    -- include: ontime.plans imputed_flights
), estimates AS (
    SELECT DISTINCT ON (flight_id) flight_id, delay_minutes AS score
    FROM flight_events
    WHERE event_type = 'ESTIMATE' AND NOT isnan(delay_minutes)
    ORDER BY flight_id, event_time DESC, event_id DESC
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY op_unique_carrier ORDER BY score)
            + (count(*) OVER (PARTITION BY op_unique_carrier, score) - 1) / 2 AS place
    FROM (SELECT DISTINCT flight_id, op_unique_carrier, is_delayed FROM imputed)
    JOIN estimates USING (flight_id)
)
SELECT
    op_unique_carrier,
    count(*) FILTER (score > 15 AND is_delayed) AS true_positives,
    count(*) FILTER (score > 15 AND NOT is_delayed) AS false_positives,
    count(*) FILTER (score <= 15 AND is_delayed) AS false_negatives,
    count(*) FILTER (score <= 15 AND NOT is_delayed) AS true_negatives,
    (true_positives + true_negatives) / count(*) AS accuracy,
    (avg(place) FILTER (is_delayed) - (true_positives + false_negatives + 1) / 2)
        / nullif(false_positives + true_negatives, 0) AS auc
FROM ranked
GROUP BY op_unique_carrier
