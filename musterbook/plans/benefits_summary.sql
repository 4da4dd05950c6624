SELECT emplid, first_name, last_name, dept_name, job_title, service_line, plan_type, benefit_category, benefit_plan,
    coverage_elect, 'Enrolled' AS enrollment_status, covrg_cd, coverage_level, ded_cur AS deduction_per_period,
    annual_ee_cost, coverage_begin_dt
FROM enrollment
