SELECT benefit_category, count(DISTINCT emplid) AS enrolled_count, avg(annual_ee_cost) AS avg_annual_ee_cost
FROM enrollment
GROUP BY benefit_category
