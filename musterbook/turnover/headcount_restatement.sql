WITH job_month AS (
    SELECT month, emplid,
        last(empl_status ORDER BY effdt, effseq) AS final,
        last(empl_status ORDER BY effdt, effseq) FILTER (lastupddttm IS NULL OR lastupddttm::DATE <= month_end)
            AS reported
    FROM calendar JOIN ps_job ON effdt <= month_end
    GROUP BY month, emplid, empl_rcd
),
person_month AS (
    SELECT month, bool_or(final = 'A') IS TRUE AS final, bool_or(reported = 'A') IS TRUE AS reported
    FROM job_month GROUP BY month, emplid
)
SELECT month, count(*) FILTER (reported) AS reported_headcount, count(*) FILTER (final) AS final_headcount,
    count(*) FILTER (final AND NOT reported) AS missed, count(*) FILTER (reported AND NOT final) AS overcounted
FROM calendar LEFT JOIN person_month USING (month)
GROUP BY month
