SELECT emplid, full_name, empl_status, dept_name, job_title, annual_rt, plans.*, leave.*, courses.*
FROM employee,
LATERAL (
    SELECT count(*) AS enrolled_plans, (26 * sum(ded_cur))::DECIMAL(28, 2) AS annual_ee_cost
    FROM election_now WHERE election_now.emplid = employee.emplid AND coverage_elect = 'E'
) AS plans,
LATERAL (
    SELECT sum(balance)::DECIMAL(28, 2) AS leave_hours FROM account_now WHERE account_now.emplid = employee.emplid
) AS leave,
LATERAL (
    SELECT count(*) AS required_assigned, count(*) FILTER (attendance = 'C') AS required_completed
    FROM ps_training WHERE ps_training.emplid = employee.emplid AND training_reason = 'REQ'
) AS courses
