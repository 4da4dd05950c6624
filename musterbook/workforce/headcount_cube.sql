SELECT lpad(bin(15 - grouping(service_line, clinical_flag, full_part_time_desc, gender_desc)), 4, '0') AS grouped_by,
    service_line, clinical_flag, full_part_time_desc AS employment_type, gender_desc AS gender,
    count(DISTINCT emplid) FILTER (empl_status = 'A') AS headcount,
    count(DISTINCT emplid) FILTER (empl_status = 'T') AS terminated_count,
    count(DISTINCT emplid) FILTER (empl_status = 'L') AS on_leave_count,
    avg(age) FILTER (empl_status = 'A') AS avg_age
FROM counted_job
GROUP BY CUBE (service_line, clinical_flag, full_part_time_desc, gender_desc)
