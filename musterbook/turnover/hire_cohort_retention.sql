WITH anniversary AS (
    SELECT *, hire_dt + 365 * years_after AS day
    FROM (
        SELECT emplid, hire_dt, unnest(generate_series(1, (DATE '2025-12-31' - hire_dt) // 365))::INT AS years_after
        FROM ps_employment WHERE empl_rcd = 0
    )
)
SELECT year(hire_dt)::INT AS hire_year, years_after, count(*) AS eligible,
    count(*) FILTER (empl_status IN ('A', 'L', 'P', 'S', 'W')) AS retained, 100 * retained / eligible AS retention_pct
FROM anniversary
ASOF LEFT JOIN (SELECT * FROM job_day WHERE empl_rcd = 0) AS job ON anniversary.emplid = job.emplid AND day >= effdt
GROUP BY 1, 2
