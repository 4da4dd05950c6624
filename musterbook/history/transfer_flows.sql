WITH flow AS (
    SELECT year(effdt)::INT AS move_year, deptid_before AS from_deptid, deptid AS to_deptid,
        count(*) AS moves, count(DISTINCT emplid) AS people
    FROM job_day
    WHERE effdt <= '2025-12-31' AND deptid <> deptid_before AND empl_status = 'A' AND status_before = 'A'
    GROUP BY ALL
)
SELECT flow.*, flow.moves - coalesce(back.moves, 0) AS net_moves
FROM flow
LEFT JOIN flow AS back
    ON back.move_year = flow.move_year AND back.from_deptid = flow.to_deptid AND back.to_deptid = flow.from_deptid
