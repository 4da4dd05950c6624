SELECT clinical_flag, completion_status, count(*) AS total_assigned, count(DISTINCT emplid) AS employees,
    count(DISTINCT course_title) AS courses
FROM required_record
GROUP BY ALL
