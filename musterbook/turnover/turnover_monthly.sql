SELECT month, deptid, count(DISTINCT opening) AS opening_headcount, count(DISTINCT closing) AS closing_headcount,
    count(DISTINCT leaver) AS terminations,
    200 * terminations / nullif(opening_headcount + closing_headcount, 0) AS turnover_pct,
    12 * turnover_pct AS annualized_pct
FROM (
    SELECT month, deptid, emplid AS closing FROM active_at_month_end
    UNION ALL BY NAME SELECT month_end + 1 AS month, deptid, emplid AS opening FROM active_at_month_end
    UNION ALL BY NAME SELECT month, deptid, emplid AS leaver FROM termination
)
WHERE month <= '2025-12-01'
GROUP BY month, deptid
