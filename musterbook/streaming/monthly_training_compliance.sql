SELECT date_trunc('month', course_start_dt)::DATE AS month, service_line, clinical_flag, count(*) AS total_assigned,
    count(*) FILTER (done) AS completed, count(*) FILTER (NOT done) AS not_completed,
    100 * completed / total_assigned AS compliance_rate
FROM required_record
GROUP BY 1, 2, 3
