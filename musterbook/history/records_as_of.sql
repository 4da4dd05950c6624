SELECT emplid, empl_rcd, effdt, effseq, empl_status, deptid, jobcode, annual_rt, full_name, sex, mar_status
FROM (SELECT * FROM job_day WHERE effdt <= '2023-06-30' AND coalesce(next_effdt, 'infinity') > '2023-06-30')
LEFT JOIN (
    SELECT DISTINCT ON (emplid) emplid, name AS full_name FROM ps_names
    WHERE name_type = 'PRI' AND effdt <= '2023-06-30' ORDER BY effdt DESC
) USING (emplid)
LEFT JOIN (
    SELECT DISTINCT ON (emplid) emplid, sex, mar_status FROM ps_pers_data_effdt
    WHERE effdt <= '2023-06-30' ORDER BY effdt DESC
) USING (emplid)
