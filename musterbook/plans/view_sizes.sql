SELECT 'vw_employee_roster' AS view_name, count(*) AS row_count, count(DISTINCT emplid) AS employees FROM roster
UNION ALL
SELECT 'vw_benefits_summary', count(*), count(DISTINCT emplid) FROM enrollment
UNION ALL
SELECT 'vw_leave_balances', count(*), count(DISTINCT emplid)
FROM ps_leave_accrual JOIN employee USING (emplid) WHERE empl_status = 'A'
UNION ALL
SELECT 'vw_training_compliance', count(*), count(DISTINCT emplid) FROM course_record
