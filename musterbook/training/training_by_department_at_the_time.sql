SELECT year(course_start_dt)::INT AS start_year, effdt IS NOT NULL AS matched, deptid, count(*) AS total_assigned,
    count(*) FILTER (attendance = 'C') AS completed, count(DISTINCT ps_training.emplid) AS employees,
    100 * completed / total_assigned AS compliance_rate
FROM ps_training
LEFT JOIN (SELECT * FROM job_day WHERE empl_rcd = 0) AS job
    ON job.emplid = ps_training.emplid
    AND effdt <= course_start_dt AND coalesce(next_effdt, 'infinity') > course_start_dt
WHERE training_reason = 'REQ'
GROUP BY 1, 2, 3
