SELECT service_line, count(DISTINCT emplid) FILTER (empl_status = 'A') AS headcount,
    avg(tenure_years) FILTER (empl_status = 'A') AS avg_tenure_years,
    100 * count(DISTINCT emplid) FILTER (empl_status = 'A' AND clinical_flag = 'Clinical') / nullif(headcount, 0)
        AS clinical_pct
FROM counted_job
GROUP BY service_line
