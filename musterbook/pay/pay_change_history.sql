SELECT emplid, empl_rcd, effdt, effseq, action, old_annual_rt, annual_rt AS new_annual_rt,
    100 * (annual_rt::DECIMAL(28, 2) - old_annual_rt)::DOUBLE / nullif(old_annual_rt, 0) AS change_pct,
    (effdt - lag(effdt) OVER (PARTITION BY emplid, empl_rcd ORDER BY effdt, effseq))::INT AS days_since_last
FROM (
    SELECT *, lag(annual_rt) OVER (PARTITION BY emplid, empl_rcd ORDER BY effdt, effseq) AS old_annual_rt
    FROM (SELECT DISTINCT * FROM ps_job WHERE annual_rt IS NOT NULL)
)
WHERE annual_rt <> old_annual_rt
