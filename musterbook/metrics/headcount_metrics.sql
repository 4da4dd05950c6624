WITH spread AS (
    SELECT *, unnest(map_entries(MAP {
        'total': NULL, 'service_line': service_line, 'department': dept_name, 'department_id': deptid,
        'job_title': job_title, 'job_family': job_family, 'clinical_flag': clinical_flag,
        'location_name': location_name, 'city': city, 'state': state, 'tenure_band': tenure_band,
        'age_band': age_band, 'hire_year': year(hire_dt)::VARCHAR, 'hire_month': strftime(hire_dt, '%Y-%m-01'),
        'employment_type': full_part_time_desc, 'flsa_status': flsa_desc, 'employee_status': empl_status_desc,
        'gender': gender_desc, 'ethnicity': ethnicity_desc
    }), recursive := true), if(empl_status = 'A', emplid, NULL) AS active
    FROM counted_job
    UNION ALL BY NAME SELECT 'total' AS key
)
SELECT key AS dimension, value AS dimension_value,
    count(DISTINCT active) AS headcount,
    count(DISTINCT emplid) AS total_employees,
    count(DISTINCT emplid) FILTER (empl_status = 'T') AS terminated_count,
    count(DISTINCT emplid) FILTER (empl_status = 'L') AS on_leave_count,
    avg(tenure_years) FILTER (active IS NOT NULL) AS avg_tenure_years,
    avg(age) FILTER (active IS NOT NULL) AS avg_age,
    count(DISTINCT active) FILTER (clinical_flag = 'Clinical') AS clinical_headcount,
    100 * clinical_headcount / nullif(headcount, 0) AS clinical_pct,
    100 * count(DISTINCT active) FILTER (full_part_time = 'F') / nullif(headcount, 0) AS full_time_pct
FROM spread
GROUP BY key, value
