SELECT DISTINCT dept_name AS department, ethnicity_desc AS ethnicity,
    count(DISTINCT emplid) OVER (PARTITION BY dept_name, ethnicity_desc) AS headcount,
    100 * headcount / count(DISTINCT emplid) OVER (PARTITION BY dept_name) AS department_pct,
    100 * count(DISTINCT emplid) OVER (PARTITION BY ethnicity_desc) / count(DISTINCT emplid) OVER () AS company_pct
FROM active_job
