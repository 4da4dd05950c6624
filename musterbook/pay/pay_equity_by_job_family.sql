SELECT job_family,
    count(DISTINCT emplid) FILTER (gender = 'F') AS female_count,
    count(DISTINCT emplid) FILTER (gender = 'M') AS male_count,
    count(DISTINCT emplid) - female_count - male_count AS other_count,
    avg(annual_rt) FILTER (gender = 'F') AS female_avg,
    avg(annual_rt) FILTER (gender = 'M') AS male_avg,
    median(annual_rt::DOUBLE) FILTER (gender = 'F') AS female_median,
    median(annual_rt::DOUBLE) FILTER (gender = 'M') AS male_median,
    100 * female_avg / nullif(male_avg, 0) AS avg_ratio_pct,
    100 * female_median / nullif(male_median, 0) AS median_ratio_pct
FROM paid_job
GROUP BY job_family
