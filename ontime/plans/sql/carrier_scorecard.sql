WITH imputed AS (
    -- include: ontime.plans imputed_flights
), named AS (
    SELECT * FROM imputed LEFT JOIN carriers ON carrier_code = op_unique_carrier
), peers AS (
    SELECT carrier_type, 100 * avg(is_delayed::INT) AS peer_delay_rate FROM named GROUP BY carrier_type
)
SELECT
    op_unique_carrier,
    carrier_name,
    carrier_type,
    count(*) AS flights,
    count(cancellation_code) AS cancelled,
    100 * avg(is_delayed::INT) AS delay_rate,
    avg(dep_delay) FILTER (dep_delay > 0) AS avg_dep_delay_min,
    peer_delay_rate
FROM named
LEFT JOIN peers USING (carrier_type)
GROUP BY ALL
