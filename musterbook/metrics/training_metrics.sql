WITH spread AS (
    SELECT *, unnest(map_entries(MAP {
        'total': NULL, 'course_title': course_title, 'completion_status': completion_status,
        'service_line': service_line, 'department': dept_name, 'clinical_flag': clinical_flag, 'job_title': job_title
    }), recursive := true)
    FROM required_record
    UNION ALL BY NAME SELECT 'total' AS key
)
SELECT key AS dimension, value AS dimension_value,
    count(emplid) AS total_assigned, count(*) FILTER (done) AS completed, count(*) FILTER (NOT done) AS not_completed,
    100 * completed / nullif(total_assigned, 0) AS compliance_rate,
    count(DISTINCT emplid) FILTER (done) AS employees_compliant
FROM spread
GROUP BY key, value
