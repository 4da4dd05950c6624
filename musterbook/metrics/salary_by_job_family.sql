SELECT (row_number() OVER (ORDER BY avg(annual_rt) DESC, job_family NULLS LAST))::INT AS sort_order, job_family,
    avg(annual_rt) AS avg_annual_salary, median(annual_rt::DOUBLE) AS median_annual_salary,
    count(DISTINCT emplid) AS employee_count
FROM paid_job
GROUP BY job_family
