SELECT emplid, count(*) AS active_jobs, min(empl_rcd) AS main_empl_rcd, first(deptid ORDER BY empl_rcd) AS main_deptid,
    bool_or(empl_rcd = 0) AS primary_active, count(DISTINCT deptid) AS departments,
    sum(std_hours)::DECIMAL(28, 2) AS total_std_hours, sum(annual_rt)::DECIMAL(28, 2) AS total_annual_rt
FROM job_now
WHERE empl_status = 'A'
GROUP BY emplid
HAVING count(*) >= 2
