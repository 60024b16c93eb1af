WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT
    op_unique_carrier,
    threshold,
    count(*) AS flights,
    count(*) - count(known_dep_delay) AS missing,
    count(*) FILTER (known_dep_delay > threshold) AS late,
    avg(known_dep_delay) FILTER (known_dep_delay > threshold) AS avg_late_min,
    100 * late / count(*) AS rate_imputed,
    100 * late / nullif(count(known_dep_delay), 0) AS rate_dropped
FROM (SELECT *, unnest([0, 15]) AS threshold FROM imputed)
GROUP BY op_unique_carrier, threshold
