SELECT business_unit, reg_temp, count(DISTINCT emplid) FILTER (empl_status = 'A') AS headcount,
    count(DISTINCT emplid) AS total_employees, (sum(std_hours) FILTER (empl_status = 'A'))::DOUBLE / 40 AS fte,
    fte / nullif(headcount, 0) AS fte_per_head
FROM counted_job
GROUP BY business_unit, reg_temp
