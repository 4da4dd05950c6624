SELECT full_part_time_desc AS employment_type, flsa_desc AS flsa_status, count(DISTINCT emplid) AS employee_count,
    avg(annual_rt) AS avg_annual_salary, avg(hourly_rt) AS avg_hourly_rate,
    100 * avg(annual_rt) / nullif(any_value(exempt_avg), 0) AS pct_of_exempt
FROM paid_job
LEFT JOIN (
    SELECT full_part_time_desc, avg(annual_rt) AS exempt_avg FROM paid_job WHERE flsa_desc = 'Exempt' GROUP BY ALL
) USING (full_part_time_desc)
GROUP BY 1, 2
