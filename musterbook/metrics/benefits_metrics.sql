WITH spread AS (
    SELECT *, unnest(map_entries(MAP {
        'total': NULL, 'benefit_category': benefit_category, 'benefit_plan': benefit_plan,
        'coverage_level': coverage_level, 'service_line': service_line, 'department': dept_name
    }), recursive := true)
    FROM enrollment
    UNION ALL BY NAME SELECT 'total' AS key
)
SELECT key AS dimension, value AS dimension_value, count(DISTINCT emplid) AS enrolled_count,
    avg(ded_cur) AS avg_ee_deduction, avg(annual_ee_cost) AS avg_annual_ee_cost,
    sum(annual_ee_cost)::DECIMAL(28, 2) AS total_annual_ee_cost
FROM spread
GROUP BY key, value
