SELECT emplid, roster_rows,
    (SELECT count(*) FROM ps_job WHERE emplid = repeated.emplid AND effseq = 0) AS job_rows,
    (SELECT count(*) FROM ps_names WHERE emplid = repeated.emplid AND name_type = 'PRI') AS primary_names,
    (SELECT count(*) FROM ps_pers_data_effdt WHERE emplid = repeated.emplid) AS personal_rows,
    (SELECT count(*) FROM ps_divers_ethnic WHERE emplid = repeated.emplid AND primary_indicator = 'Y')
        AS primary_ethnicities
FROM (SELECT emplid, count(*) AS roster_rows FROM literal_roster GROUP BY emplid) AS repeated
WHERE roster_rows > 1
