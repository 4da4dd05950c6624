SELECT emplid, empl_rcd, job_family, grade, full_part_time_desc AS employment_type, annual_rt,
    count(*) OVER alike AS peers, median(annual_rt::DOUBLE) OVER alike AS peer_median,
    100 * annual_rt::DOUBLE / nullif(peer_median, 0) AS pct_of_median,
    rank() OVER (alike ORDER BY annual_rt DESC) AS pay_rank
FROM paid_job
WINDOW alike AS (PARTITION BY job_family, grade, full_part_time_desc)
