WITH scored AS (
    -- include: ontime.ml historical_average_scores
), scores AS (
    SELECT score, count(*) FILTER (is_delayed) AS delayed, count(*) FILTER (NOT is_delayed) AS on_time
    FROM scored
    GROUP BY score
), points AS (
    SELECT
        row_number() OVER flagged AS position,
        score AS threshold,
        (sum(delayed) OVER flagged)::BIGINT AS true_positives,
        (sum(on_time) OVER flagged)::BIGINT AS false_positives,
        sum(delayed) OVER () AS positives,
        sum(on_time) OVER () AS negatives
    FROM scores
    WINDOW flagged AS (ORDER BY score DESC)
)
SELECT
    position,
    threshold,
    true_positives,
    false_positives,
    true_positives / nullif(positives, 0) AS tpr,
    false_positives / nullif(negatives, 0) AS fpr,
    (true_positives + negatives - false_positives) / (positives + negatives) AS accuracy
FROM points
