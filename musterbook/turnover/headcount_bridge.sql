WITH pair AS (
    SELECT * FROM (SELECT month_end + 1 AS month, emplid, empl_rcd, [deptid] AS was FROM active_at_month_end)
    FULL JOIN (SELECT month, emplid, empl_rcd, [deptid] AS now FROM active_at_month_end) USING (month, emplid, empl_rcd)
)
SELECT month, place[1] AS deptid,
    count(*) FILTER (NOT closes) AS opening,
    count(*) FILTER (closes AND other IS NULL) AS joined,
    count(*) FILTER (closes AND other IS NOT NULL AND other IS DISTINCT FROM place) AS moved_in,
    count(*) FILTER (NOT closes AND other IS NOT NULL AND other IS DISTINCT FROM place) AS moved_out,
    count(*) FILTER (NOT closes AND other IS NULL) AS departed,
    count(*) FILTER (closes) AS closing
FROM (
    SELECT month, true AS closes, now AS place, was AS other FROM pair
    UNION ALL SELECT month, false, was, now FROM pair
)
WHERE place IS NOT NULL AND month <= '2025-12-01'
GROUP BY 1, 2
