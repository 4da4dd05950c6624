SELECT dept_name AS department, benefit_plan AS leave_type, count(*) AS accounts,
    count(*) FILTER (balance < 0) AS overdrawn, count(*) FILTER (rate IS NULL) AS unpriced,
    sum(balance)::DECIMAL(28, 2) AS available_hours, coalesce(sum(balance * rate) FILTER (balance > 0), 0) AS liability
FROM account_now
JOIN (SELECT *, coalesce(hourly_rt::DOUBLE, annual_rt::DOUBLE / 2080) AS rate FROM employee) USING (emplid)
WHERE empl_status = 'A'
GROUP BY 1, 2
