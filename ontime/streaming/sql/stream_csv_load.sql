WITH judged AS (
    -- include: ontime.plans judged_csv_lines
)
SELECT fl_date::DATE AS fl_day, count(*) AS flights, count(*) FILTER (dep_delay > 15) AS delayed,
    count(DISTINCT file_name) AS files
FROM judged
WHERE verdict = 'accepted'
GROUP BY fl_day
