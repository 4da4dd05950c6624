SELECT emplid, plan_type, if(last_job_effdt IS NULL, 'no job', 'left') AS reason, benefit_plan, effdt,
    (26 * ded_cur::DECIMAL(28, 2))::DECIMAL(28, 2) AS annual_ee_cost, last_job_effdt,
    (DATE '2025-12-31' - last_job_effdt)::INT AS days_since
FROM election_now
LEFT JOIN (SELECT emplid, max(effdt) AS last_job_effdt FROM job_now GROUP BY emplid) USING (emplid)
WHERE coverage_elect = 'E'
    AND emplid NOT IN (SELECT emplid FROM job_now WHERE empl_status IS NULL OR empl_status NOT IN ('T', 'R', 'D'))
