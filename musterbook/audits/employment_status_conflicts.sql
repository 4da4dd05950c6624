SELECT emplid, empl_rcd, key AS conflict, empl_status, hire_dt, termination_dt
FROM (
    SELECT *, unnest(map_entries(MAP {
        'active_but_terminated': empl_status = 'A' AND termination_dt <= '2025-12-31',
        'left_without_date': empl_status IN ('T', 'R', 'D') AND termination_dt IS NULL,
        'ends_before_hire': termination_dt < hire_dt,
        'no_hire_date': hire_dt IS NULL,
        'history_before_hire': earliest < hire_dt
    }), recursive := true)
    FROM job_now
    JOIN ps_employment USING (emplid, empl_rcd)
    JOIN (SELECT emplid, empl_rcd, min(effdt) AS earliest FROM ps_job GROUP BY ALL) USING (emplid, empl_rcd)
)
WHERE value
