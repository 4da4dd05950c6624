WITH stored (table_name, cells, effdt) AS (
    SELECT 'ps_job', [UNPACK(COLUMNS(*)::VARCHAR)], effdt FROM ps_job
    UNION ALL SELECT 'ps_person', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM ps_person
    UNION ALL SELECT 'ps_names', [UNPACK(COLUMNS(*)::VARCHAR)], effdt FROM ps_names
    UNION ALL SELECT 'ps_pers_data_effdt', [UNPACK(COLUMNS(*)::VARCHAR)], effdt FROM ps_pers_data_effdt
    UNION ALL SELECT 'ps_employment', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM ps_employment
    UNION ALL SELECT 'ps_dept_tbl', [UNPACK(COLUMNS(*)::VARCHAR)], effdt FROM ps_dept_tbl
    UNION ALL SELECT 'ps_location_tbl', [UNPACK(COLUMNS(*)::VARCHAR)], effdt FROM ps_location_tbl
    UNION ALL SELECT 'ps_jobcode_tbl', [UNPACK(COLUMNS(*)::VARCHAR)], effdt FROM ps_jobcode_tbl
    UNION ALL SELECT 'ps_divers_ethnic', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM ps_divers_ethnic
    UNION ALL SELECT 'ps_health_benefit', [UNPACK(COLUMNS(*)::VARCHAR)], effdt FROM ps_health_benefit
    UNION ALL SELECT 'ps_leave_accrual', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM ps_leave_accrual
    UNION ALL SELECT 'ps_training', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM ps_training
),
expected (table_name, required, dated) AS (
    VALUES ('ps_job', true, true), ('ps_person', true, false), ('ps_names', true, true),
        ('ps_pers_data_effdt', true, true), ('ps_employment', true, false), ('ps_dept_tbl', true, true),
        ('ps_location_tbl', true, true), ('ps_jobcode_tbl', true, true), ('ps_divers_ethnic', false, false),
        ('ps_health_benefit', false, true), ('ps_leave_accrual', false, false), ('ps_training', false, false)
)
SELECT table_name, required, count(cells) AS row_count, count(cells) - count(DISTINCT cells) AS repeated_rows,
    count(DISTINCT cells[1]) AS distinct_ids, count(*) FILTER (list_count(cells) < len(cells)) AS rows_with_null,
    if(dated, count(*) FILTER (effdt > '2025-12-31'), NULL) AS rows_dated_ahead
FROM expected LEFT JOIN stored USING (table_name)
GROUP BY table_name, required, dated
