WITH corrected AS (
    -- include: ontime.jobs flight_corrections_merge
), records AS (
    SELECT DISTINCT *, false AS is_current FROM flights
    UNION ALL BY NAME
    SELECT *, true AS is_current FROM corrected
)
SELECT
    origin,
    count(*) FILTER (NOT is_current) AS flights_before,
    avg(if(NOT isnan(dep_delay), dep_delay, 0)) FILTER (NOT is_current) AS avg_delay_before,
    count(*) FILTER (is_current) AS flights_after,
    avg(if(NOT isnan(dep_delay), dep_delay, 0)) FILTER (is_current) AS avg_delay_after
FROM records
WHERE origin IS NOT NULL AND dest IS NOT NULL AND op_unique_carrier IS NOT NULL
GROUP BY origin
