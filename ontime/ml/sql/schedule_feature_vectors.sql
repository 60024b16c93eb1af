WITH usable AS (
    -- include: ontime.ml usable_flights
), origins AS (
    SELECT origin, any_value(origin_idx) AS idx, any_value(avg_delay_origin) AS mean FROM usable GROUP BY origin
), dests AS (
    SELECT DISTINCT dest, dest_idx AS idx FROM usable
), operators AS (
    SELECT DISTINCT op_unique_carrier, op_unique_carrier_idx AS idx FROM usable
), planned AS (
    SELECT DISTINCT
        schedule_id,
        coalesce(origins.idx, (SELECT count(*) FROM origins))::DOUBLE AS origin_idx,
        coalesce(dests.idx, (SELECT count(*) FROM dests))::DOUBLE AS dest_idx,
        coalesce(operators.idx, (SELECT count(*) FROM operators))::DOUBLE AS op_unique_carrier_idx,
        coalesce(distance, (SELECT quantile_disc(distance, 0.5) FROM usable))::DOUBLE AS distance,
        coalesce(floor(crs_dep_time / 100), (SELECT quantile_disc(dep_hour, 0.5) FROM usable))::DOUBLE AS dep_hour,
        month(fl_date)::DOUBLE AS fl_month,
        coalesce(origins.mean, (SELECT avg(dep_delay) FROM usable)) AS avg_delay_origin
    FROM flight_schedule
    LEFT JOIN origins USING (origin)
    LEFT JOIN dests USING (dest)
    LEFT JOIN operators USING (op_unique_carrier)
)
SELECT
    *,
    coalesce(origin_idx / nullif((SELECT stddev_samp(origin_idx) FROM usable), 0), 0)
        AS origin_idx_scaled,
    coalesce(dest_idx / nullif((SELECT stddev_samp(dest_idx) FROM usable), 0), 0)
        AS dest_idx_scaled,
    coalesce(op_unique_carrier_idx / nullif((SELECT stddev_samp(op_unique_carrier_idx) FROM usable), 0), 0)
        AS op_unique_carrier_idx_scaled,
    coalesce(distance / nullif((SELECT stddev_samp(distance) FROM usable), 0), 0)
        AS distance_scaled,
    coalesce(dep_hour / nullif((SELECT stddev_samp(dep_hour) FROM usable), 0), 0)
        AS dep_hour_scaled,
    coalesce(fl_month / nullif((SELECT stddev_samp(fl_month) FROM usable), 0), 0)
        AS fl_month_scaled,
    coalesce(avg_delay_origin / nullif((SELECT stddev_samp(avg_delay_origin) FROM usable), 0), 0)
        AS avg_delay_origin_scaled
FROM planned
