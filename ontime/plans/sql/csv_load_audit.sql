WITH judged AS (
    -- include: ontime.plans judged_csv_lines
)
SELECT
    file_name,
    count(*) AS total_lines,
    count(*) FILTER (verdict = 'blank') AS blank_lines,
    count(*) FILTER (verdict = 'header') AS header_lines,
    count(*) FILTER (verdict = 'wrong_field_count') AS wrong_field_count,
    count(*) FILTER (verdict = 'bad_date') AS bad_date,
    count(*) FILTER (verdict = 'bad_number') AS bad_number,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'accepted' AND line_id > first_line_id) AS repeated,
    min(fl_date::DATE) FILTER (verdict = 'accepted') AS first_day,
    max(fl_date::DATE) FILTER (verdict = 'accepted') AS last_day
FROM (SELECT *, min(line_id) OVER (PARTITION BY line_text) AS first_line_id FROM judged)
GROUP BY file_name
