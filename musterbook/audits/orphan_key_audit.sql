SELECT source_column, orphan_value, count(*) AS row_count, count(DISTINCT emplid) AS people
FROM (
    SELECT 'ps_job.deptid' AS source_column, deptid AS orphan_value, emplid
    FROM ps_job ANTI JOIN ps_dept_tbl USING (deptid)
    UNION ALL SELECT 'ps_job.location', location, emplid FROM ps_job ANTI JOIN ps_location_tbl USING (location)
    UNION ALL SELECT 'ps_job.jobcode', jobcode, emplid FROM ps_job ANTI JOIN ps_jobcode_tbl USING (jobcode)
    UNION ALL SELECT 'ps_job.emplid', emplid, emplid FROM ps_job ANTI JOIN ps_person USING (emplid)
    UNION ALL SELECT 'ps_job.supervisor_id', supervisor_id, emplid
    FROM ps_job ANTI JOIN ps_person ON supervisor_id = ps_person.emplid
    UNION ALL SELECT 'ps_health_benefit.emplid', emplid, emplid
        FROM ps_health_benefit ANTI JOIN ps_person USING (emplid)
    UNION ALL SELECT 'ps_leave_accrual.emplid', emplid, emplid FROM ps_leave_accrual ANTI JOIN ps_person USING (emplid)
    UNION ALL SELECT 'ps_training.emplid', emplid, emplid FROM ps_training ANTI JOIN ps_person USING (emplid)
)
WHERE orphan_value IS NOT NULL
GROUP BY source_column, orphan_value
