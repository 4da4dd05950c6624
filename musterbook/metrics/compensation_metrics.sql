WITH spread AS (
    SELECT *, unnest(map_entries(MAP {
        'total': NULL, 'service_line': service_line, 'department': dept_name, 'job_title': job_title,
        'job_family': job_family, 'clinical_flag': clinical_flag, 'pay_grade': grade, 'state': state,
        'tenure_band': tenure_band, 'flsa_status': flsa_desc, 'gender': gender_desc, 'ethnicity': ethnicity_desc,
        'employment_type': full_part_time_desc
    }), recursive := true)
    FROM paid_job
    UNION ALL BY NAME SELECT 'total' AS key
)
SELECT key AS dimension, value AS dimension_value,
    avg(annual_rt) AS avg_annual_salary, median(annual_rt::DOUBLE) AS median_annual_salary,
    min(annual_rt) AS min_salary, max(annual_rt) AS max_salary, sum(annual_rt)::DECIMAL(28, 2) AS total_salary_cost,
    avg(hourly_rt) AS avg_hourly_rate, count(DISTINCT emplid) AS employee_count
FROM spread
GROUP BY key, value
