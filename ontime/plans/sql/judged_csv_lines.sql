-- Every delivered line with its fields, their typed values and the verdict on it.
WITH pieces AS (
    SELECT
        *,
        [
            regexp_replace(piece, '^"([^"]*)"$', '\1')
            FOR piece IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)
        ] AS fields
    FROM flight_csv_lines
), trimmed AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN fields] AS bare FROM pieces
), numbers AS (
    SELECT *, [if(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?'), field, NULL) FOR field IN bare] AS digits
    FROM trimmed
), typed AS (
    SELECT
        line_id,
        file_name,
        line_text,
        fields,
        bare,
        CASE
            WHEN regexp_full_match(bare[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                AND bare[1] >= '0001'
            THEN try_strptime(bare[1], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        END AS fl_date,
        nullif(fields[2], '') AS op_unique_carrier,
        nullif(fields[3], '') AS origin,
        nullif(fields[4], '') AS dest,
        try_cast(split_part(digits[5], '.', 1) AS INT) AS crs_dep_time,
        digits[6]::DOUBLE AS dep_delay,
        digits[7]::DOUBLE AS arr_delay,
        try_cast(split_part(digits[8], '.', 1) AS INT) AS air_time,
        try_cast(split_part(digits[9], '.', 1) AS INT) AS distance,
        digits[10]::DOUBLE AS carrier_delay,
        digits[11]::DOUBLE AS weather_delay,
        digits[12]::DOUBLE AS nas_delay,
        digits[13]::DOUBLE AS security_delay,
        digits[14]::DOUBLE AS late_aircraft_delay,
        nullif(fields[15], '') AS fl_num,
        nullif(fields[16], '') AS unique_carrier,
        nullif(fields[17], '') AS tail_num,
        nullif(fields[18], '') AS cancellation_code
    FROM numbers
)
SELECT
    *,
    CASE
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN lower(fields[1]) = 'fl_date' THEN 'header'
        WHEN len(fields) <> 18 THEN 'wrong_field_count'
        WHEN fl_date IS NULL THEN 'bad_date'
        WHEN list_count(bare[5:14]) > list_count([
            crs_dep_time, dep_delay, arr_delay, air_time, distance,
            carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
        ]) THEN 'bad_number'
        ELSE 'accepted'
    END AS verdict
FROM typed
