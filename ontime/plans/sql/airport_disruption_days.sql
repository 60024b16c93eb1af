WITH imputed AS (
    -- include: ontime.plans imputed_flights
), daily AS (
    SELECT
        origin,
        fl_day,
        count(*) AS flights,
        count(*) FILTER (is_delayed) AS delayed,
        count(cancellation_code) AS cancelled
    FROM imputed
    WHERE origin IS NOT NULL
    GROUP BY origin, fl_day
), compared AS (
    SELECT
        daily.*,
        coalesce(sum(earlier.flights), 0)::BIGINT AS prior_flights,
        coalesce(sum(earlier.delayed), 0)::BIGINT AS prior_delayed
    FROM daily
    LEFT JOIN daily AS earlier ON earlier.origin = daily.origin AND daily.fl_day - earlier.fl_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, delayed >= 3 AND prior_flights > 0 AND delayed * prior_flights >= 2 * prior_delayed * flights AS is_disrupted
FROM compared
