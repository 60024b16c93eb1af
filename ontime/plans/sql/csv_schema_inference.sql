WITH judged AS (
    -- include: ontime.plans judged_csv_lines
), cells AS (
    SELECT file_name, position::INT AS position, bare[position] AS text
    FROM (SELECT file_name, bare, unnest(range(1, 19)) AS position FROM judged WHERE verdict NOT IN ('blank', 'header'))
), shapes AS (
    SELECT
        *,
        regexp_full_match(text, '-?[0-9]+') AS is_whole,
        regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AS is_number,
        regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            AND text >= '0001' AND try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NOT NULL AS is_moment
    FROM cells
)
SELECT
    file_name,
    position,
    [
        'fl_date', 'op_unique_carrier', 'origin', 'dest', 'crs_dep_time', 'dep_delay', 'arr_delay', 'air_time',
        'distance', 'carrier_delay', 'weather_delay', 'nas_delay', 'security_delay', 'late_aircraft_delay',
        'fl_num', 'unique_carrier', 'tail_num', 'cancellation_code'
    ][position] AS column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(text AS INT)) FILTER (is_whole) THEN 'int'
        WHEN count(try_cast(text AS BIGINT)) FILTER (is_whole) THEN 'bigint'
        WHEN count(*) FILTER (is_number) THEN 'double'
        WHEN count(*) FILTER (is_moment AND length(text) = 10) THEN 'date'
        WHEN count(*) FILTER (is_moment) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS filled_values
FROM shapes
GROUP BY file_name, position
