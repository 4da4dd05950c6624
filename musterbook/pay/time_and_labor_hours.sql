WITH entry AS (
    SELECT DISTINCT *, 'reported' AS kind FROM xx_tl_rptd_time
    UNION ALL BY NAME
    SELECT DISTINCT *, if(payable_status IN ('AP', 'PD'), 'payable', 'held') AS kind FROM xx_tl_payable_time
),
total AS (
    SELECT deptid, trc, count(DISTINCT entry.emplid) AS employees,
        coalesce(sum(tl_quantity) FILTER (kind = 'reported'), 0)::DECIMAL(28, 2) AS reported_hours,
        coalesce(sum(tl_quantity) FILTER (kind = 'payable'), 0)::DECIMAL(28, 2) AS payable_hours,
        coalesce(sum(tl_quantity) FILTER (kind = 'held'), 0)::DECIMAL(28, 2) AS held_hours
    FROM entry
    ASOF LEFT JOIN job_day ON entry.emplid = job_day.emplid AND entry.empl_rcd = job_day.empl_rcd AND dur >= effdt
    WHERE dur <= '2025-12-31'
    GROUP BY deptid, trc
)
SELECT *, 100 * (sum(if(trc = 'OVT', payable_hours, 0)) OVER department)::DOUBLE
    / nullif(sum(payable_hours) OVER department, 0) AS overtime_pct
FROM total
WINDOW department AS (PARTITION BY deptid)
