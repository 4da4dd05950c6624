SELECT emplid, first_name, last_name, dept_name, job_title, service_line, clinical_flag, course, course_title,
    attendance, completion_status, training_reason, requirement_type, course_start_dt, course_end_dt, course_grade,
    training_type
FROM course_record
