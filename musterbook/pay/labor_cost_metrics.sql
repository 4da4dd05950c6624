WITH entry AS (
    SELECT sheet.*, job_day.deptid, coalesce(hourly_rt::DOUBLE, annual_rt::DOUBLE / 2080) AS rate,
        tl_quantity * rate * if(trc = 'OVT', 1.5, 1) AS cost,
        if(dept.eff_status = 'A', dept.descr, NULL) AS department,
        if(code.eff_status = 'A', job_family, NULL) AS job_family
    FROM (SELECT DISTINCT * FROM xx_tl_payable_time WHERE payable_status IN ('AP', 'PD')) AS sheet
    ASOF LEFT JOIN job_day ON sheet.emplid = job_day.emplid AND sheet.empl_rcd = job_day.empl_rcd AND dur >= job_day.effdt
    ASOF LEFT JOIN ps_dept_tbl AS dept ON job_day.deptid = dept.deptid AND dur >= dept.effdt
    ASOF LEFT JOIN ps_jobcode_tbl AS code ON job_day.jobcode = code.jobcode AND dur >= code.effdt
),
cell AS (
    SELECT entry.*, unnest(map_entries(MAP {
        'total': NULL, 'month': strftime(dur, '%Y-%m-01'), 'service_line': coalesce(service_line, 'Corporate'),
        'department': department, 'job_family': job_family,
        'clinical_flag': if(
            job_family IN ['NRS', 'NURS', 'NURSING', 'THR', 'THER', 'THERAPY', 'AID', 'AIDE', 'CLIN', 'CLINICAL'],
            'Clinical', 'Non-Clinical'
        )
    }), recursive := true)
    FROM entry LEFT JOIN line_of ON deptid = line_deptid
    UNION ALL BY NAME SELECT 'total' AS key
)
SELECT key AS dimension, value AS dimension_value, count(DISTINCT emplid) AS employees,
    coalesce(sum(tl_quantity), 0)::DECIMAL(28, 2) AS paid_hours,
    coalesce(sum(tl_quantity) FILTER (rate IS NULL), 0)::DECIMAL(28, 2) AS unpriced_hours,
    coalesce(sum(cost), 0) AS labor_cost, coalesce(sum(cost) FILTER (trc = 'OVT'), 0) AS overtime_cost,
    100 * coalesce(sum(tl_quantity) FILTER (trc IN ('REG', 'OVT')), 0)::DOUBLE / nullif(paid_hours, 0) AS productive_pct
FROM cell
GROUP BY 1, 2
