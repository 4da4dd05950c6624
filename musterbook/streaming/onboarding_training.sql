SELECT emplid, effdt AS hire_dt, count(DISTINCT course) AS courses, min(course_start_dt) AS first_start_dt,
    (first_start_dt - effdt)::INT AS days_to_first
FROM (SELECT DISTINCT emplid, empl_rcd, effdt, action FROM ps_job)
JOIN (SELECT DISTINCT * FROM ps_training) USING (emplid)
WHERE empl_rcd = 0 AND action = 'HIR' AND training_reason = 'REQ' AND attendance = 'C'
    AND course_start_dt BETWEEN effdt AND effdt + 30
GROUP BY emplid, effdt
