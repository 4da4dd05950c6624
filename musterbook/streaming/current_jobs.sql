SELECT emplid, empl_rcd, effdt, effseq, empl_status, deptid, jobcode, supervisor_id, annual_rt FROM job_now
