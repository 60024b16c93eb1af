WITH judged AS (
    -- include: ontime.plans judged_csv_lines
)
SELECT * EXCLUDE (line_text, fields, bare, verdict)
FROM judged
WHERE verdict = 'accepted'
