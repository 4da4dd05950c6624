WITH earlier AS (
    SELECT emplid, empl_rcd, full_name, empl_status, deptid, dept_name, jobcode, annual_rt, supervisor_id
    FROM (SELECT * FROM job_day WHERE effdt <= '2024-12-31' AND coalesce(next_effdt, 'infinity') > '2024-12-31')
    JOIN (
        SELECT DISTINCT ON (emplid) emplid, name AS full_name FROM ps_names
        WHERE name_type = 'PRI' AND effdt <= '2024-12-31' ORDER BY effdt DESC
    ) USING (emplid)
    LEFT JOIN (
        SELECT DISTINCT ON (deptid) deptid, if(eff_status = 'A', descr, NULL) AS dept_name FROM ps_dept_tbl
        WHERE effdt <= '2024-12-31' ORDER BY effdt DESC
    ) USING (deptid)
    WHERE emplid IN (SELECT emplid FROM ps_pers_data_effdt WHERE effdt <= '2024-12-31')
)
SELECT emplid, empl_rcd, if(earlier.emplid IS NULL, 'added', 'changed') AS change_type,
    if(earlier.emplid IS NULL, NULL, concat_ws(',',
        if(earlier.full_name IS DISTINCT FROM roster.full_name, 'full_name', NULL),
        if(earlier.empl_status IS DISTINCT FROM roster.empl_status, 'empl_status', NULL),
        if(earlier.deptid IS DISTINCT FROM roster.deptid, 'deptid', NULL),
        if(earlier.dept_name IS DISTINCT FROM roster.dept_name, 'dept_name', NULL),
        if(earlier.jobcode IS DISTINCT FROM roster.jobcode, 'jobcode', NULL),
        if(earlier.annual_rt IS DISTINCT FROM roster.annual_rt, 'annual_rt', NULL),
        if(earlier.supervisor_id IS DISTINCT FROM roster.supervisor_id, 'supervisor_id', NULL)
    )) AS changed_fields,
    earlier.empl_status AS old_status, roster.empl_status AS new_status,
    earlier.annual_rt AS old_annual_rt, roster.annual_rt AS new_annual_rt
FROM roster LEFT JOIN earlier USING (emplid, empl_rcd)
WHERE change_type = 'added' OR changed_fields <> ''
