SELECT benefit_category, coverage_level, count(DISTINCT emplid) AS enrolled_count,
    100 * enrolled_count / sum(enrolled_count) OVER (PARTITION BY benefit_category) AS share_pct,
    avg(ded_cur) AS avg_ee_deduction
FROM enrollment
GROUP BY benefit_category, coverage_level
