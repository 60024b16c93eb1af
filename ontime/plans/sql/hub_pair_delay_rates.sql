WITH imputed AS (
    -- include: ontime.plans imputed_flights
)
SELECT
    coalesce(departure.hub_class, 'unknown') AS origin_class,
    coalesce(arrival.hub_class, 'unknown') AS dest_class,
    distance_group,
    count(*) AS flights,
    count(*) FILTER (is_delayed) AS delayed,
    100 * delayed / count(*) AS delay_rate
FROM imputed
LEFT JOIN airports AS departure ON departure.airport_code = origin
LEFT JOIN airports AS arrival ON arrival.airport_code = dest
GROUP BY origin_class, dest_class, distance_group
