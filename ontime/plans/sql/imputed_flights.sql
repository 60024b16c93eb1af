-- Flights with missing minutes as 0 and the derived columns that the other statements share.
WITH zeroed AS (
    SELECT
        * REPLACE (
            if(NOT isnan(dep_delay), dep_delay, 0) AS dep_delay,
            if(NOT isnan(arr_delay), arr_delay, 0) AS arr_delay,
            if(NOT isnan(carrier_delay), carrier_delay, 0) AS carrier_delay,
            if(NOT isnan(weather_delay), weather_delay, 0) AS weather_delay,
            if(NOT isnan(nas_delay), nas_delay, 0) AS nas_delay,
            if(NOT isnan(security_delay), security_delay, 0) AS security_delay,
            if(NOT isnan(late_aircraft_delay), late_aircraft_delay, 0) AS late_aircraft_delay
        ),
        if(NOT isnan(dep_delay), dep_delay, NULL) AS known_dep_delay,
        if(NOT isnan(arr_delay), arr_delay, NULL) AS known_arr_delay
    FROM flights
)
SELECT
    *,
    dep_delay > 15 AS is_delayed,
    origin IS NOT NULL AND dest IS NOT NULL AND op_unique_carrier IS NOT NULL AS has_codes,
    fl_date::DATE AS fl_day,
    month(fl_date)::INT AS fl_month,
    date_trunc('month', fl_date)::DATE AS month_start,
    floor(crs_dep_time / 100)::INT AS dep_hour,
    CASE
        WHEN distance < 500 THEN 'Short Haul (< 500 mi)'
        WHEN distance < 2000 THEN 'Medium Haul (500-2000 mi)'
        ELSE 'Long Haul (> 2000 mi)'
    END AS distance_group,
    greatest(carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay) AS max_delay_min,
    CASE max_delay_min
        WHEN carrier_delay THEN 'Carrier'
        WHEN weather_delay THEN 'Weather'
        WHEN nas_delay THEN 'NAS (System)'
        WHEN security_delay THEN 'Security'
        ELSE 'Late Aircraft'
    END AS primary_delay_cause
FROM zeroed
