WITH codes AS (
    SELECT unnest(['origin', 'dest', 'op_unique_carrier']) AS feature, unnest([origin, dest, op_unique_carrier]) AS code
    FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND op_unique_carrier IS NOT NULL
)
SELECT
    feature,
    code,
    count(*) AS frequency,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, code) - 1)::INT AS idx
FROM codes
GROUP BY feature, code
