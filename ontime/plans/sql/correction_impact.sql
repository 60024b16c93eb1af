WITH imputed AS (
    -- include: ontime.plans imputed_flights
), deciding AS (
    SELECT * REPLACE (if(NOT isnan(dep_delay), dep_delay, 0) AS dep_delay)
    FROM flight_corrections
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY issued_at DESC, correction_id DESC) = 1
), changes AS (
    SELECT
        if(reported.flight_id IS NULL, deciding.op_unique_carrier, reported.op_unique_carrier) AS op_unique_carrier,
        CASE WHEN is_deleted THEN 'withdrawn' WHEN reported.flight_id IS NULL THEN 'added' ELSE 'revised' END AS kind,
        reported.dep_delay AS old_delay,
        deciding.dep_delay AS new_delay
    FROM deciding
    LEFT JOIN (SELECT DISTINCT * FROM imputed) AS reported ON reported.flight_id = deciding.flight_id
    WHERE NOT (is_deleted AND reported.flight_id IS NULL)
)
SELECT
    op_unique_carrier,
    count(*) FILTER (kind = 'revised') AS revised,
    count(*) FILTER (kind = 'added') AS added,
    count(*) FILTER (kind = 'withdrawn') AS withdrawn,
    count(*) FILTER (kind = 'revised' AND old_delay > 15 AND new_delay <= 15) AS became_on_time,
    count(*) FILTER (kind = 'revised' AND old_delay <= 15 AND new_delay > 15) AS became_delayed,
    sum(if(kind = 'revised', new_delay - old_delay, 0)) AS minutes_change
FROM changes
GROUP BY op_unique_carrier
