WITH figures AS (
    -- include: ontime.jobs report_figures
)
SELECT
    report AS chart,
    (row_number() OVER (
        PARTITION BY report
        ORDER BY if(report = 'hourly_delays', try_cast(label AS INT), -figures.value) NULLS FIRST, label NULLS FIRST
    ))::INT AS position,
    label,
    coalesce(figures.value, delayed) AS value,
    CASE
        WHEN report = 'delay_cause_breakdown'
        THEN 100 * figures.value / nullif(sum(figures.value) OVER (PARTITION BY report), 0)
    END AS percentage
FROM figures
