SELECT if(grouping(state) = 1, 'total', 'state') AS level, state, median(annual_rt::DOUBLE) AS median_annual_salary,
    min(annual_rt) AS min_salary, max(annual_rt) AS max_salary, count(DISTINCT emplid) AS employee_count
FROM paid_job
WHERE job_family IN ('NRS', 'NURS', 'NURSING')
GROUP BY ROLLUP (state)
