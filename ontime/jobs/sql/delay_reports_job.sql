WITH judged AS (
    -- include: ontime.plans judged_csv_lines
), flights AS (
    SELECT * FROM judged WHERE verdict NOT IN ('blank', 'header')
)
-- include: ontime.jobs report_figures
