WITH placed AS (
    SELECT
        origin,
        dest,
        air_time,
        row_number() OVER (PARTITION BY origin, dest ORDER BY air_time) AS place,
        count(*) OVER (PARTITION BY origin, dest) AS n
    FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND air_time > 0
)
SELECT
    origin,
    dest,
    count(*) AS flights,
    min(air_time) AS min_air_time,
    min(air_time) FILTER (place = (n + 1) // 2) AS median_air_time,
    min(air_time) FILTER (place = (9 * n + 9) // 10) AS p90_air_time,
    max(air_time) AS max_air_time,
    avg(air_time) AS avg_air_time
FROM placed
GROUP BY origin, dest
