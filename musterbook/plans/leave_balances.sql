SELECT emplid, first_name, last_name, dept_name, job_title, service_line, tenure_years, benefit_plan AS leave_type,
    accrual_proc_dt AS as_of_date, COLUMNS('^hrs_'), balance::DECIMAL(18, 2) AS available_balance
FROM accrual JOIN employee USING (emplid)
WHERE empl_status = 'A'
