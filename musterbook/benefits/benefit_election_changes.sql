WITH election_then AS (
    SELECT DISTINCT ON (emplid, plan_type) * FROM ps_health_benefit WHERE effdt <= '2024-12-31' ORDER BY effdt DESC
)
SELECT emplid, plan_type,
    CASE
        WHEN was.effdt IS NULL THEN 'joined'
        WHEN now.effdt IS NULL THEN 'dropped'
        WHEN [was.benefit_plan, was.covrg_cd] IS DISTINCT FROM [now.benefit_plan, now.covrg_cd] THEN 'switched'
        ELSE 'kept'
    END AS change_type,
    was.benefit_plan AS old_plan, now.benefit_plan AS new_plan,
    (26 * was.ded_cur::DECIMAL(28, 2))::DECIMAL(28, 2) AS old_annual_cost,
    (26 * now.ded_cur::DECIMAL(28, 2))::DECIMAL(28, 2) AS new_annual_cost
FROM (SELECT * FROM election_then WHERE coverage_elect = 'E') AS was
FULL JOIN (SELECT * FROM election_now WHERE coverage_elect = 'E') AS now USING (emplid, plan_type)
