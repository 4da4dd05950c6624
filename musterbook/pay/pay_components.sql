SELECT if(grouping(emplid) = 1, 'department', 'job') AS level, deptid, emplid, empl_rcd,
    count(comp_ratecd) AS components, count(comp_ratecd) - count(yearly) AS unpriced,
    sum(yearly * base::INT)::DECIMAL(28, 2) AS base_pay, sum(yearly * (NOT base)::INT)::DECIMAL(28, 2) AS additional_pay,
    sum(yearly)::DECIMAL(28, 2) AS total_pay,
    100 * sum(yearly * (NOT base)::INT)::DOUBLE / nullif(sum(yearly), 0) AS additional_pct
FROM (
    SELECT deptid, emplid, empl_rcd, comp_ratecd, comp_ratecd = 'BASE' AS base,
        part.comprate::DECIMAL(24, 2) * MAP {'A': 1, 'M': 12, 'B': 26, 'H': 52 * std_hours}[part.comp_frequency] AS yearly
    FROM job_now LEFT JOIN (SELECT DISTINCT * FROM xx_ps_compensation) AS part USING (emplid, empl_rcd, effdt, effseq)
    WHERE empl_status = 'A'
)
GROUP BY GROUPING SETS ((deptid, emplid, empl_rcd), (deptid))
