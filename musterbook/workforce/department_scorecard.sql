SELECT jobs.*, coalesce(enrolled_count, 0) AS enrolled_count, total_annual_ee_cost,
    coalesce(total_assigned, 0) AS total_assigned, compliance_rate
FROM (
    SELECT dept_name AS department, count(DISTINCT emplid) FILTER (empl_status = 'A') AS headcount,
        count(DISTINCT emplid) FILTER (empl_status = 'T') AS terminated_count,
        (sum(annual_rt) FILTER (empl_status = 'A'))::DECIMAL(28, 2) AS total_salary_cost
    FROM roster GROUP BY dept_name
) AS jobs
LEFT JOIN (
    SELECT dept_name, count(DISTINCT emplid) AS enrolled_count,
        sum(annual_ee_cost)::DECIMAL(28, 2) AS total_annual_ee_cost
    FROM enrollment GROUP BY dept_name
) AS benefits ON benefits.dept_name IS NOT DISTINCT FROM department
LEFT JOIN (
    SELECT dept_name, count(*) AS total_assigned, 100 * count(*) FILTER (done) / count(*) AS compliance_rate
    FROM required_record GROUP BY dept_name
) AS training ON training.dept_name IS NOT DISTINCT FROM department
