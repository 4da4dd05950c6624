SELECT if(grouping(dept_name) = 1, 'total', 'department') AS level, dept_name AS department,
    count(DISTINCT emplid) AS clinical_staff, count(DISTINCT overdue.emplid) AS staff_overdue,
    count(overdue.emplid) AS overdue_rows, 100 * staff_overdue / nullif(clinical_staff, 0) AS overdue_pct
FROM employee LEFT JOIN (SELECT emplid FROM required_record WHERE NOT done) AS overdue USING (emplid)
WHERE empl_status = 'A' AND clinical_flag = 'Clinical'
GROUP BY ROLLUP (dept_name)
