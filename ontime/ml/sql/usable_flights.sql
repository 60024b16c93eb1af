-- The flights that a model can learn from, with their seven unscaled features.
WITH imputed AS (
    -- include: ontime.plans imputed_flights
), counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY origin) AS origin_rows,
        count(*) OVER (PARTITION BY dest) AS dest_rows,
        count(*) OVER (PARTITION BY op_unique_carrier) AS carrier_rows,
        avg(dep_delay) OVER (PARTITION BY origin) AS avg_delay_origin
    FROM imputed
    WHERE has_codes AND crs_dep_time IS NOT NULL AND distance IS NOT NULL
)
SELECT
    *,
    dense_rank() OVER (ORDER BY origin_rows DESC, origin) - 1 AS origin_idx,
    dense_rank() OVER (ORDER BY dest_rows DESC, dest) - 1 AS dest_idx,
    dense_rank() OVER (ORDER BY carrier_rows DESC, op_unique_carrier) - 1 AS op_unique_carrier_idx
FROM counted
