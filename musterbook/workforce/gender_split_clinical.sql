SELECT DISTINCT clinical_flag, gender_desc AS gender,
    count(DISTINCT emplid) OVER (PARTITION BY clinical_flag, gender_desc) AS headcount,
    100 * headcount / count(DISTINCT emplid) OVER (PARTITION BY clinical_flag) AS share_pct
FROM active_job
