WITH judged AS (
    -- include: ontime.plans judged_csv_lines
), records AS (
    SELECT op_unique_carrier, origin, dest, dep_delay, false AS is_after FROM judged WHERE verdict <> 'header'
    UNION ALL
    SELECT op_unique_carrier, origin, dest, dep_delay, true FROM flights
), rated AS (
    SELECT *, if(dep_delay > 15 AND NOT isnan(dep_delay), 100, 0) AS points
    FROM records
    WHERE op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
), on_routes AS (
    SELECT
        *,
        avg(if(is_after, NULL, points)) OVER route AS route_rate_before,
        bool_or(NOT is_after) OVER route AS was_flown,
        bool_or(is_after) OVER route AS is_flown,
        row_number() OVER route = 1 AS is_first
    FROM rated
    WINDOW route AS (PARTITION BY op_unique_carrier, origin, dest)
)
SELECT
    op_unique_carrier,
    count(*) FILTER (NOT is_after) AS flights_before,
    count(*) FILTER (is_after) AS flights_after,
    avg(points) FILTER (NOT is_after) AS rate_before,
    avg(points) FILTER (is_after) AS rate_after,
    count(*) FILTER (is_first AND was_flown AND is_flown) AS shared_routes,
    count(*) FILTER (is_first AND NOT was_flown) AS new_routes,
    count(*) FILTER (is_first AND NOT is_flown) AS dropped_routes,
    avg(points) FILTER (NOT is_after AND is_flown) AS shared_rate_before,
    avg(points) FILTER (is_after AND was_flown) AS shared_rate_after,
    avg(route_rate_before) FILTER (is_after) AS expected_rate_after
FROM on_routes
GROUP BY op_unique_carrier
