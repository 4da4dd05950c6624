SELECT emplid, empl_rcd, effdt AS valid_from, next_effdt AS valid_to, effseq, empl_status, action, deptid, jobcode,
    annual_rt, rows_that_day, effdt <= '2025-12-31' AND coalesce(next_effdt, 'infinity') > '2025-12-31' AS is_current
FROM job_day
JOIN (
    SELECT emplid, empl_rcd, effdt, count(DISTINCT effseq) AS rows_that_day FROM ps_job GROUP BY ALL
) USING (emplid, empl_rcd, effdt)
