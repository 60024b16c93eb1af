WITH usable AS (
    -- include: ontime.ml usable_flights
), both_sides AS (
    SELECT false AS is_planned, origin, dest, op_unique_carrier, distance, crs_dep_time FROM usable
    UNION ALL
    SELECT true, origin, dest, op_unique_carrier, distance, crs_dep_time FROM (SELECT DISTINCT * FROM flight_schedule)
), inputs AS (
    SELECT
        is_planned,
        unnest(['origin', 'dest', 'op_unique_carrier', 'distance', 'dep_hour']) AS input,
        unnest([
            origin,
            dest,
            op_unique_carrier,
            (floor(distance / 250)::BIGINT * 250)::VARCHAR,
            floor(crs_dep_time / 100)::INT::VARCHAR
        ]) AS value
    FROM both_sides
), counts AS (
    SELECT input, value, count(*) FILTER (is_planned) AS planned, count(*) FILTER (NOT is_planned) AS flown
    FROM inputs
    GROUP BY input, value
), shares AS (
    SELECT *, planned / nullif(sum(planned) OVER whole, 0) - flown / nullif(sum(flown) OVER whole, 0) AS gain
    FROM counts
    WINDOW whole AS (PARTITION BY input)
)
SELECT
    input,
    sum(planned)::BIGINT AS planned_flights,
    sum(if(value IS NULL, planned, 0))::BIGINT AS missing,
    sum(if(value IS NOT NULL AND flown = 0, planned, 0))::BIGINT AS unseen,
    sum(abs(gain)) / 2 AS shifted_share,
    last(value ORDER BY gain, value) FILTER (value IS NOT NULL AND gain > 0) AS largest_gain
FROM shares
GROUP BY input
