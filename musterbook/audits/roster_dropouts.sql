SELECT emplid, empl_rcd, empl_status, deptid,
    emplid NOT IN (SELECT emplid FROM ps_person) AS no_person,
    emplid NOT IN (SELECT emplid FROM name_now) AS no_primary_name,
    emplid NOT IN (SELECT emplid FROM personal_now) AS no_personal_data,
    NOT EXISTS (
        SELECT * FROM ps_employment AS e WHERE e.emplid = job_now.emplid AND e.empl_rcd = job_now.empl_rcd
    ) AS no_employment
FROM job_now ANTI JOIN roster USING (emplid, empl_rcd)
