WITH counts AS (
    SELECT month,
        (SELECT count(DISTINCT emplid) FROM active_at_month_end AS a WHERE a.month = calendar.month) AS closing,
        (SELECT count(DISTINCT emplid) FROM termination WHERE termination.month = calendar.month) AS terminations
    FROM calendar
)
SELECT *, 1200 * terminations / nullif(avg_headcount, 0) AS annualized_pct,
    if(count(*) OVER past = 12, 100 * sum(terminations) OVER past / nullif(avg(avg_headcount) OVER past, 0), NULL)
        AS trailing_12m_pct
FROM (
    SELECT month, closing AS closing_headcount,
        (closing + lag(closing, 1, 0) OVER (ORDER BY month)) / 2 AS avg_headcount, terminations
    FROM counts
)
WINDOW past AS (ORDER BY month ROWS 11 PRECEDING)
