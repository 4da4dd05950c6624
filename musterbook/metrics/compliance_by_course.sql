SELECT (row_number() OVER (ORDER BY compliance_rate, course_title NULLS LAST))::INT AS sort_order, *
FROM (
    SELECT course_title, 100 * count(*) FILTER (done) / count(*) AS compliance_rate,
        count(*) FILTER (done) AS completed, count(*) FILTER (NOT done) AS not_completed
    FROM required_record
    GROUP BY course_title
)
