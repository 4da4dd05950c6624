SELECT emplid, empl_rcd, (row_number() OVER spells)::INT AS spell_number, empl_status, effdt AS start_dt,
    lead(effdt) OVER spells - 1 AS end_dt, (lead(effdt, 1, DATE '2026-01-01') OVER spells - effdt)::INT AS days,
    lead(empl_status) OVER spells AS next_status
FROM (
    SELECT * FROM job_day
    WHERE effdt <= '2025-12-31'
    QUALIFY empl_status IS DISTINCT FROM status_before OR effdt = min(effdt) OVER (PARTITION BY emplid, empl_rcd)
)
WINDOW spells AS (PARTITION BY emplid, empl_rcd ORDER BY effdt)
