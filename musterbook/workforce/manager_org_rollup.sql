SELECT above AS emplid, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS total_reports,
    count(*) FILTER (empl_status = 'A') AS headcount,
    (sum(annual_rt) FILTER (empl_status = 'A'))::DECIMAL(28, 2) AS total_salary_cost, max(steps)::INT AS levels_below
FROM superior JOIN person_with_boss USING (emplid)
WHERE steps > 0
GROUP BY above
