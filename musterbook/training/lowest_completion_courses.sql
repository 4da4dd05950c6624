SELECT
    (row_number() OVER (ORDER BY compliance_rate, total_assigned DESC, course_title NULLS LAST))::INT AS sort_order, *
FROM (
    SELECT course_title, count(*) AS total_assigned, count(*) FILTER (done) AS completed,
        100 * completed / total_assigned AS compliance_rate
    FROM required_record
    WHERE clinical_flag = 'Clinical'
    GROUP BY course_title
)
WHERE total_assigned >= 20
QUALIFY sort_order <= 10
