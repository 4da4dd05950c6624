SELECT (row_number() OVER (ORDER BY turnover_pct DESC, deptid))::INT AS sort_order, *
FROM (
    SELECT deptid, dept_name, coalesce(leavers, 0) AS terminations, person_months / 12 AS avg_headcount,
        1200 * terminations / person_months AS turnover_pct
    FROM (
        SELECT deptid, count(DISTINCT (month, emplid)) AS person_months FROM active_at_month_end
        WHERE year(month) = 2025 AND deptid IS NOT NULL GROUP BY deptid
    )
    LEFT JOIN (
        SELECT deptid, count(DISTINCT emplid) AS leavers FROM termination WHERE year(month) = 2025 GROUP BY deptid
    ) USING (deptid)
    LEFT JOIN department_now USING (deptid)
)
WHERE avg_headcount >= 5
QUALIFY sort_order <= 10
