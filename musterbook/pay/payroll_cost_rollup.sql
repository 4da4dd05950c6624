WITH cost AS (
    SELECT ['department', 'service_line', 'total'][1 + bit_count(grouping(service_line, dept_name))] AS level,
        service_line, dept_name AS department, sum(annual_rt)::DECIMAL(28, 2) AS total_salary_cost,
        count(DISTINCT emplid) AS employee_count
    FROM paid_job
    GROUP BY ROLLUP (service_line, dept_name)
)
SELECT cost.*, 100 * cost.total_salary_cost::DOUBLE / nullif(parent.total_salary_cost, 0) AS pct_of_parent
FROM cost
LEFT JOIN cost AS parent
    ON (cost.level = 'service_line' AND parent.level = 'total')
    OR (cost.level = 'department' AND parent.level = 'service_line' AND parent.service_line = cost.service_line)
