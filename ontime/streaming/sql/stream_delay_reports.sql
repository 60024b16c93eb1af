WITH each_once AS (
    SELECT DISTINCT * FROM flights
)
SELECT report, label, coalesce(value, delayed) AS value
FROM (
    WITH flights AS (SELECT * FROM each_once)
    -- include: ontime.jobs report_figures
)
