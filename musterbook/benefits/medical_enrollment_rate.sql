SELECT if(grouping(dept_name) = 1, 'total', 'department') AS level, dept_name AS department, count(*) AS headcount,
    count(*) FILTER (ever) AS ever_enrolled, count(*) FILTER (now) AS enrolled,
    100 * enrolled / nullif(headcount, 0) AS enrollment_pct
FROM (
    SELECT dept_name,
        emplid IN (SELECT emplid FROM ps_health_benefit WHERE plan_type[1] = '1' AND coverage_elect = 'E') AS ever,
        emplid IN (SELECT emplid FROM election_now WHERE plan_type[1] = '1' AND coverage_elect = 'E') AS now
    FROM employee WHERE empl_status = 'A'
)
GROUP BY ROLLUP (dept_name)
