SELECT age_band, tenure_band, count(DISTINCT emplid) AS headcount,
    count(DISTINCT emplid) FILTER (birthdate IS NULL OR hire_dt IS NULL) AS missing_dates,
    100 * headcount / any_value(in_band) AS pct_of_age_band
FROM active_job
JOIN (SELECT age_band, count(DISTINCT emplid) AS in_band FROM active_job GROUP BY age_band) USING (age_band)
GROUP BY age_band, tenure_band
