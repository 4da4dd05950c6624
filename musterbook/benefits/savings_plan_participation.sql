SELECT service_line, full_part_time_desc AS employment_type, count(DISTINCT emplid) AS headcount,
    count(DISTINCT saving.emplid) AS participants, 100 * participants / headcount AS participation_pct,
    (26 * sum(ded_cur))::DECIMAL(28, 2) AS total_contribution,
    total_contribution::DOUBLE / participants AS avg_contribution
FROM employee
LEFT JOIN (SELECT * FROM election_now WHERE plan_type[1] = '4' AND coverage_elect = 'E') AS saving USING (emplid)
WHERE empl_status = 'A'
GROUP BY 1, 2
