SELECT year(effdt)::INT AS termination_year, service_line, action, action_reason,
    coalesce(any_value(descr), action_reason) AS reason, count(*) AS terminations, count(DISTINCT emplid) AS people,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY termination_year, service_line) AS share_pct
FROM termination
LEFT JOIN (
    SELECT DISTINCT ON (action, action_reason) action, action_reason, descr FROM xx_ps_actn_reason_tbl
    WHERE effdt <= '2025-12-31' ORDER BY effdt DESC
) USING (action, action_reason)
GROUP BY 1, 2, 3, 4
