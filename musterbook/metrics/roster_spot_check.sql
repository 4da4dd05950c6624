SELECT count(*) AS total_rows, count(DISTINCT emplid) AS unique_employees,
    sum((empl_status IS NOT DISTINCT FROM 'A')::INT)::BIGINT AS active,
    sum((empl_status IS NOT DISTINCT FROM 'T')::INT)::BIGINT AS terminated,
    sum((clinical_flag = 'Clinical')::INT)::BIGINT AS clinical,
    count(DISTINCT state) AS states, count(DISTINCT deptid) AS departments
FROM roster
