SELECT dept_name AS department, count(DISTINCT emplid) FILTER (empl_status = 'A') AS headcount,
    count(DISTINCT emplid) FILTER (empl_status = 'T') AS terminated_count,
    count(DISTINCT emplid) FILTER (empl_status = 'L') AS on_leave_count,
    100 * headcount / (SELECT nullif(count(DISTINCT emplid), 0) FROM active_job) AS share_pct
FROM counted_job
GROUP BY dept_name
