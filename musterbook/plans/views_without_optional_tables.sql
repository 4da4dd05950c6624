SELECT emplid, empl_rcd, full_name, empl_status, dept_name, job_title, location_name,
    NULL::VARCHAR AS ethnic_grp_cd, 'Not Available' AS ethnicity_desc, email_addr
FROM roster
