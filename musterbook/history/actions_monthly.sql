SELECT date_trunc('month', effdt)::DATE AS month, service_line,
    count(*) FILTER (action = 'HIR') AS hires, count(*) FILTER (action = 'PRO') AS promotions,
    count(*) FILTER (action = 'TER') AS terminations, count(*) FILTER (action = 'PAY') AS pay_changes,
    count(*) FILTER (action = 'XFR') AS transfers, count(*) FILTER (action = 'LOA') AS leaves,
    count(*) - hires - promotions - terminations - pay_changes - transfers - leaves AS other_actions,
    count(*) AS total_actions, count(DISTINCT emplid) AS people
FROM (SELECT DISTINCT * FROM ps_job) JOIN line_of ON deptid IS NOT DISTINCT FROM line_deptid
GROUP BY 1, 2
