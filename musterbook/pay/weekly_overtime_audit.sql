WITH entry AS (
    SELECT sheet.*, flsa_status IS NOT DISTINCT FROM 'E' AS exempt
    FROM (SELECT DISTINCT * FROM xx_tl_rptd_time WHERE trc IN ('REG', 'OVT')) AS sheet
    ASOF LEFT JOIN job_day ON sheet.emplid = job_day.emplid AND sheet.empl_rcd = job_day.empl_rcd AND dur >= effdt
)
SELECT emplid, date_trunc('week', dur)::DATE AS week_start, count(DISTINCT empl_rcd) AS jobs,
    coalesce(sum(tl_quantity) FILTER (NOT exempt), 0)::DECIMAL(28, 2) AS worked_hours,
    greatest(worked_hours - 40, 0)::DECIMAL(28, 2) AS overtime_due,
    coalesce(sum(tl_quantity) FILTER (NOT exempt AND trc = 'OVT'), 0)::DECIMAL(28, 2) AS overtime_reported,
    (overtime_due - overtime_reported)::DECIMAL(28, 2) AS shortfall,
    coalesce(sum(tl_quantity) FILTER (exempt AND trc = 'OVT'), 0)::DECIMAL(28, 2) AS exempt_overtime
FROM entry
GROUP BY 1, 2
HAVING shortfall <> 0 OR exempt_overtime <> 0
