SELECT standard_name, required, if(row_count IS NULL, 'MISSING', 'FOUND') AS status,
    if(row_count IS NULL, NULL, upper(standard_name)) AS actual_table, row_count
FROM (
    SELECT 'ps_job' AS standard_name, true AS required, count(*) AS row_count FROM ps_job
    UNION ALL SELECT 'ps_person', true, count(*) FROM ps_person
    UNION ALL SELECT 'ps_names', true, count(*) FROM ps_names
    UNION ALL SELECT 'ps_pers_data_effdt', true, count(*) FROM ps_pers_data_effdt
    UNION ALL SELECT 'ps_employment', true, count(*) FROM ps_employment
    UNION ALL SELECT 'ps_dept_tbl', true, count(*) FROM ps_dept_tbl
    UNION ALL SELECT 'ps_location_tbl', true, count(*) FROM ps_location_tbl
    UNION ALL SELECT 'ps_jobcode_tbl', true, count(*) FROM ps_jobcode_tbl
    UNION ALL SELECT 'ps_divers_ethnic', false, count(*) FROM ps_divers_ethnic
    UNION ALL SELECT 'ps_health_benefit', false, count(*) FROM ps_health_benefit
    UNION ALL SELECT 'ps_leave_accrual', false, count(*) FROM ps_leave_accrual
    UNION ALL SELECT 'ps_training', false, count(*) FROM ps_training
    UNION ALL SELECT unnest([
        'ps_compensation', 'ps_savings_plan', 'ps_email_addresses', 'ps_actn_reason_tbl', 'tl_rptd_time',
        'tl_payable_time'
    ]), false, NULL
)
