SELECT if(service_line = 'Pharmacy', 'Corporate', service_line) AS service_line,
    if(job_family IN ('NRS', 'THERAPY', 'AIDE'), 'Clinical', 'Non-Clinical') AS clinical_flag,
    service_line AS usual_service_line, clinical_flag AS usual_clinical_flag,
    count(*) AS jobs, count(DISTINCT emplid) AS headcount
FROM active_job
GROUP BY 1, 2, 3, 4
