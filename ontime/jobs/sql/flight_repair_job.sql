WITH given AS (
    SELECT DISTINCT *, coalesce(op_unique_carrier, unique_carrier) AS any_carrier FROM flights
), spellings AS (
    SELECT code, translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM (SELECT any_carrier AS code FROM given UNION SELECT origin FROM given UNION SELECT dest FROM given)
), carrier_fixes AS (
    SELECT * FROM spellings
    WHERE code NOT IN (SELECT carrier_code FROM carriers) AND tidied IN (SELECT carrier_code FROM carriers)
), airport_fixes AS (
    SELECT * FROM spellings
    WHERE code NOT IN (SELECT airport_code FROM airports) AND tidied IN (SELECT airport_code FROM airports)
), respelt AS (
    SELECT
        given.*,
        coalesce(carrier_fixes.tidied, any_carrier) AS new_carrier,
        coalesce(at_origin.tidied, origin) AS spelt_origin,
        coalesce(at_dest.tidied, dest) AS spelt_dest,
        tail_num IS NOT NULL AND crs_dep_time IS NOT NULL AND cancellation_code IS NULL AS is_leg
    FROM given
    LEFT JOIN carrier_fixes ON carrier_fixes.code = any_carrier
    LEFT JOIN airport_fixes AS at_origin ON at_origin.code = origin
    LEFT JOIN airport_fixes AS at_dest ON at_dest.code = dest
), routed AS (
    SELECT
        *,
        coalesce(spelt_origin, if(is_leg, lag(spelt_dest) OVER legs, NULL)) AS new_origin,
        coalesce(spelt_dest, if(is_leg, lead(spelt_origin) OVER legs, NULL)) AS new_dest
    FROM respelt
    WINDOW legs AS (PARTITION BY is_leg, tail_num, fl_date::DATE ORDER BY crs_dep_time, flight_id)
), usual AS (
    SELECT new_origin, new_dest, distance AS usual_distance
    FROM (SELECT new_origin, new_dest, distance, count(*) AS uses FROM routed WHERE distance > 0 GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY new_origin, new_dest ORDER BY uses DESC, distance) = 1
), repaired AS (
    SELECT *, if(distance > 0, distance, coalesce(usual_distance, distance)) AS new_distance
    FROM routed
    LEFT JOIN usual USING (new_origin, new_dest)
)
SELECT
    flight_id,
    new_carrier AS op_unique_carrier,
    new_origin AS origin,
    new_dest AS dest,
    new_distance AS distance,
    (new_carrier IS DISTINCT FROM repaired.op_unique_carrier)::INT
        + (new_origin IS DISTINCT FROM repaired.origin)::INT
        + (new_dest IS DISTINCT FROM repaired.dest)::INT
        + (new_distance IS DISTINCT FROM repaired.distance)::INT AS repairs
FROM repaired
