WITH reported AS (
    SELECT {emplid: emplid, empl_rcd: empl_rcd, dur: dur, trc: trc} AS sheet,
        sum(coalesce(tl_quantity, 0))::DECIMAL(28, 2) AS reported_hours
    FROM (SELECT DISTINCT * FROM xx_tl_rptd_time) GROUP BY ALL
),
processed AS (
    SELECT {emplid: emplid, empl_rcd: empl_rcd, dur: dur, trc: trc} AS sheet,
        sum(coalesce(tl_quantity, 0))::DECIMAL(28, 2) AS processed_hours
    FROM (SELECT DISTINCT * FROM xx_tl_payable_time) GROUP BY ALL
),
found AS (
    SELECT unnest(coalesce(reported.sheet, processed.sheet)),
        if(processed_hours IS NULL, 'not_processed', if(reported_hours IS NULL, 'not_reported', 'hours_differ'))
            AS finding,
        reported_hours, processed_hours,
        (coalesce(processed_hours, 0) - coalesce(reported_hours, 0))::DECIMAL(28, 2) AS difference
    FROM reported FULL JOIN processed ON reported.sheet IS NOT DISTINCT FROM processed.sheet
    WHERE reported_hours IS DISTINCT FROM processed_hours
)
SELECT found.*, deptid, supervisor_id
FROM found ASOF LEFT JOIN job_day ON found.emplid = job_day.emplid AND found.empl_rcd = job_day.empl_rcd AND dur >= effdt
