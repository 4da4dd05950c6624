SELECT month, deptid, count(DISTINCT emplid) AS headcount, count(*) AS active_jobs
FROM active_at_month_end AS job
JOIN ps_employment USING (emplid, empl_rcd)
JOIN ps_person USING (emplid)
WHERE EXISTS (SELECT * FROM ps_names AS n WHERE n.emplid = job.emplid AND name_type = 'PRI' AND effdt <= month_end)
    AND EXISTS (SELECT * FROM ps_pers_data_effdt AS p WHERE p.emplid = job.emplid AND effdt <= month_end)
GROUP BY month, deptid
