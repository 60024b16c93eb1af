WITH legs AS (
    -- include: ontime.plans aircraft_legs
), starts AS (
    SELECT tail_num, fl_day, is_delayed AS started_late FROM legs WHERE leg_number = 1
)
SELECT
    leg_number,
    started_late,
    count(*) AS flights,
    count(*) FILTER (is_delayed) AS delayed,
    100 * delayed / count(*) AS delay_rate,
    avg(dep_delay) AS avg_dep_delay
FROM legs
JOIN starts USING (tail_num, fl_day)
GROUP BY leg_number, started_late
