-- The AUC by the rank-sum formula, with equal values sharing their mean rank.
WITH usable AS (
    -- include: ontime.ml usable_flights
), scores AS (
    SELECT
        unnest(['distance', 'dep_hour', 'date_hour', 'fl_month', 'avg_delay_origin']) AS feature,
        unnest([distance, dep_hour, hour(fl_date), fl_month, avg_delay_origin]) AS score,
        is_delayed
    FROM usable
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY score)
            + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS place
    FROM scores
)
SELECT
    feature,
    count(*) FILTER (is_delayed) AS positives,
    count(*) FILTER (NOT is_delayed) AS negatives,
    (sum(place) FILTER (is_delayed) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY feature
