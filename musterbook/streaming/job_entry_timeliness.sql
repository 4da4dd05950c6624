SELECT lastupddttm::DATE AS entry_date, count(*) AS job_rows,
    count(*) FILTER (lastupddttm::DATE > effdt + 30) AS late_rows,
    count(*) FILTER (lastupddttm::DATE < effdt) AS ahead_rows
FROM (SELECT DISTINCT * FROM ps_job)
GROUP BY 1
