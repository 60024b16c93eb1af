-- The four delay reports over `flights`, one below the other.
SELECT 'top_carriers' AS report, op_unique_carrier AS label, total_delayed_flights AS flights, NULL::BIGINT AS delayed,
    avg_dep_delay_min AS value
FROM (
    -- include: ontime.plans top_carriers
)
UNION ALL
SELECT 'hourly_delays', dep_hour::VARCHAR, NULL, delay_count, NULL
FROM (
    -- include: ontime.plans hourly_delays
)
UNION ALL
SELECT 'distance_rate', distance_group, total_flights, total_delayed, delay_rate
FROM (
    -- include: ontime.plans distance_rate
)
UNION ALL
SELECT 'delay_cause_breakdown', primary_delay_cause, NULL, NULL, total_delay_minutes
FROM (
    -- include: ontime.plans delay_cause_breakdown
)
