WITH imputed AS (
    -- include: ontime.plans imputed_flights
), service_months AS (
    SELECT
        op_unique_carrier,
        fl_num,
        origin,
        dest,
        month_start,
        count(DISTINCT flight_id) AS flown,
        count(DISTINCT flight_id) FILTER (is_delayed OR cancellation_code IS NOT NULL) AS failed
    FROM imputed
    WHERE has_codes AND fl_num IS NOT NULL
    GROUP BY ALL
), chronic AS (
    SELECT *, lag(month_start) OVER service + INTERVAL 1 MONTH < month_start AS follows_gap
    FROM service_months
    WHERE flown >= 10 AND failed > flown / 2
    WINDOW service AS (PARTITION BY op_unique_carrier, fl_num, origin, dest ORDER BY month_start)
), runs AS (
    SELECT *, count(*) FILTER (follows_gap) OVER service AS run
    FROM chronic
    WINDOW service AS (PARTITION BY op_unique_carrier, fl_num, origin, dest ORDER BY month_start)
)
SELECT
    op_unique_carrier,
    fl_num,
    origin,
    dest,
    min(month_start) AS first_month,
    max(month_start) AS last_month,
    count(*) AS months,
    sum(flown)::BIGINT AS flights,
    sum(failed)::BIGINT AS delayed_or_cancelled
FROM runs
GROUP BY op_unique_carrier, fl_num, origin, dest, run
