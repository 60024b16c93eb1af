WITH usable AS (
    -- include: ontime.ml usable_flights
)
SELECT
    flight_id,
    is_delayed::INT AS is_delayed,
    coalesce(origin_idx / nullif(stddev_samp(origin_idx) OVER (), 0), 0) AS origin_idx_scaled,
    coalesce(dest_idx / nullif(stddev_samp(dest_idx) OVER (), 0), 0) AS dest_idx_scaled,
    coalesce(op_unique_carrier_idx / nullif(stddev_samp(op_unique_carrier_idx) OVER (), 0), 0)
        AS op_unique_carrier_idx_scaled,
    coalesce(distance / nullif(stddev_samp(distance) OVER (), 0), 0) AS distance_scaled,
    coalesce(dep_hour / nullif(stddev_samp(dep_hour) OVER (), 0), 0) AS dep_hour_scaled,
    coalesce(fl_month / nullif(stddev_samp(fl_month) OVER (), 0), 0) AS fl_month_scaled,
    coalesce(avg_delay_origin / nullif(stddev_samp(avg_delay_origin) OVER (), 0), 0) AS avg_delay_origin_scaled
FROM usable
