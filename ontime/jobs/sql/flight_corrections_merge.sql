WITH deciding AS (
    SELECT *
    FROM flight_corrections
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT DISTINCT *, NULL::BIGINT AS correction_id FROM flights WHERE flight_id NOT IN (SELECT flight_id FROM deciding)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, is_deleted, remark) FROM deciding WHERE NOT is_deleted
