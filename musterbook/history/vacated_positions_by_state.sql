SELECT state, count(*) AS positions, count(*) FILTER (NOT filled) AS open_positions,
    100 * open_positions / positions AS open_pct
FROM (
    SELECT DISTINCT ON (position_nbr) location, EXISTS (
        SELECT * FROM job_now
        WHERE job_now.position_nbr = ps_job.position_nbr AND job_now.empl_status IN ('A', 'L', 'P', 'S', 'W')
    ) AS filled
    FROM ps_job
    WHERE position_nbr IS NOT NULL AND effdt <= '2025-12-31'
    ORDER BY effdt DESC, effseq DESC, emplid, empl_rcd
)
LEFT JOIN location_now USING (location)
GROUP BY state
