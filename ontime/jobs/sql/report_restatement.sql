WITH each_once AS (
    SELECT DISTINCT * FROM flights
), corrected AS (
    -- include: ontime.jobs flight_corrections_merge
), first_figures AS (
    WITH flights AS (SELECT * FROM each_once)
    -- include: ontime.jobs report_figures
), restated_figures AS (
    WITH flights AS (SELECT * FROM corrected)
    -- include: ontime.jobs report_figures
)
SELECT
    coalesce(earlier.report, later.report) AS report,
    coalesce(earlier.label, later.label) AS label,
    coalesce(earlier.value, earlier.delayed) AS first_value,
    coalesce(later.value, later.delayed) AS restated_value,
    restated_value - first_value AS change
FROM first_figures AS earlier
FULL JOIN restated_figures AS later ON later.report = earlier.report AND later.label IS NOT DISTINCT FROM earlier.label
