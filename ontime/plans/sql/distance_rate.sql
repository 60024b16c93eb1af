WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT
    distance_group,
    count(*) FILTER (is_delayed) AS total_delayed,
    count(*) AS total_flights,
    100 * total_delayed / total_flights AS delay_rate
FROM imputed
GROUP BY distance_group
ORDER BY delay_rate DESC, distance_group
