WITH mandatory AS (
    SELECT course FROM ps_training WHERE course IS NOT NULL
    GROUP BY course HAVING count(*) FILTER (training_reason = 'REQ') > count(*) / 2
),
completion AS (
    SELECT emplid, course, max(coalesce(course_end_dt, course_start_dt)) AS last_completed_dt FROM ps_training
    WHERE attendance = 'C' AND coalesce(course_end_dt, course_start_dt) <= '2025-12-31' GROUP BY ALL
)
SELECT emplid, course, if(last_completed_dt IS NULL, 'never', 'lapsed') AS gap_type, last_completed_dt
FROM (
    SELECT emplid, unnest((SELECT list(course) FROM mandatory)) AS course FROM employee
    WHERE empl_status = 'A' AND clinical_flag = 'Clinical'
)
LEFT JOIN completion USING (emplid, course)
WHERE year(last_completed_dt) IS DISTINCT FROM 2025
