SELECT emplid, boss_id,
    CASE WHEN next IS NULL THEN 'ok' WHEN next = emplid THEN 'in_loop' ELSE 'under_loop' END AS chain_status,
    if(next IS NULL, above, NULL) AS top_emplid, if(next IS NULL, steps, NULL)::INT AS depth
FROM person_with_boss
JOIN (SELECT DISTINCT ON (emplid) * FROM superior ORDER BY steps DESC) USING (emplid)
