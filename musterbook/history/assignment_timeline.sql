WITH turning_day AS (
    SELECT emplid, empl_rcd, deptid, effdt AS day FROM job_day
    UNION
    SELECT emplid, empl_rcd, deptid, ps_dept_tbl.effdt FROM job_day JOIN ps_dept_tbl USING (deptid)
    WHERE ps_dept_tbl.effdt > job_day.effdt AND ps_dept_tbl.effdt < coalesce(next_effdt, 'infinity')
),
named AS (
    SELECT turning_day.*, if(eff_status = 'A', descr, NULL) AS dept_name
    FROM turning_day ASOF LEFT JOIN ps_dept_tbl ON turning_day.deptid = ps_dept_tbl.deptid AND day >= effdt
)
SELECT emplid, empl_rcd, day AS valid_from, lead(day) OVER (PARTITION BY emplid, empl_rcd ORDER BY day) AS valid_to,
    deptid, dept_name
FROM (
    SELECT * FROM named
    QUALIFY [deptid, dept_name]
        IS DISTINCT FROM lag([deptid, dept_name]) OVER (PARTITION BY emplid, empl_rcd ORDER BY day)
)
