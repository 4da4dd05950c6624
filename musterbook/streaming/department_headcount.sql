SELECT deptid, count(DISTINCT emplid) FILTER (empl_status = 'A') AS headcount,
    count(DISTINCT emplid) FILTER (empl_status = 'L') AS on_leave_count,
    (sum(annual_rt) FILTER (empl_status = 'A'))::DECIMAL(28, 2) AS total_salary_cost
FROM job_now
WHERE empl_status IN ('A', 'L')
GROUP BY deptid
