SELECT ['location', 'city', 'state', 'total'][1 + bit_count(grouping(state, city, location_name))] AS level,
    state, city, location_name, count(DISTINCT emplid) AS headcount,
    count(DISTINCT emplid) FILTER (clinical_flag = 'Clinical') AS clinical_headcount
FROM active_job
GROUP BY ROLLUP (state, city, location_name)
