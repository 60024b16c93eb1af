WITH imputed AS (
    -- include: ontime.plans imputed_flights
), checked AS (
    SELECT
        flight_id,
        unnest([
            CASE WHEN NOT has_codes THEN 'missing_key' END,
            CASE
                WHEN (origin IS NOT NULL AND origin NOT IN (SELECT airport_code FROM airports))
                    OR (dest IS NOT NULL AND dest NOT IN (SELECT airport_code FROM airports))
                    OR (op_unique_carrier IS NOT NULL AND op_unique_carrier NOT IN (SELECT carrier_code FROM carriers))
                THEN 'unknown_code'
            END,
            CASE
                WHEN crs_dep_time IS NULL OR crs_dep_time NOT BETWEEN 0 AND 2400 OR crs_dep_time % 100 > 59
                THEN 'bad_time'
            END,
            CASE WHEN distance IS NULL OR distance <= 0 THEN 'bad_distance' END,
            CASE WHEN known_dep_delay IS NULL AND cancellation_code IS NULL THEN 'missing_delay' END,
            CASE WHEN is_delayed AND max_delay_min <= 0 THEN 'no_cause' END,
            CASE WHEN copies > 1 THEN 'repeated' END
        ]) AS problem,
        copies
    FROM (SELECT *, count(*) AS copies FROM imputed GROUP BY ALL)
)
SELECT * FROM checked WHERE problem IS NOT NULL
