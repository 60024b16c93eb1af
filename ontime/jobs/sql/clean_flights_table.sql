SELECT
    * EXCLUDE (fl_num, unique_carrier, tail_num, cancellation_code)
    REPLACE (if(NOT isnan(dep_delay), dep_delay, 0) AS dep_delay, if(NOT isnan(arr_delay), arr_delay, 0) AS arr_delay),
    coalesce(if(NOT isnan(dep_delay), dep_delay, NULL) > 15, false)::INT AS is_delayed,
    month(fl_date)::INT AS fl_month,
    hour(fl_date)::INT AS date_hour,
    floor(crs_dep_time / 100)::INT AS dep_hour,
    CASE
        WHEN distance < 500 THEN 'Short Haul (< 500 mi)'
        WHEN distance < 2000 THEN 'Medium Haul (500-2000 mi)'
        ELSE 'Long Haul (> 2000 mi)'
    END AS distance_group
FROM flights
