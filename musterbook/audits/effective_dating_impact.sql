SELECT metric_view, key AS measure, max(value) FILTER (dated) AS dated_value,
    max(value) FILTER (NOT dated) AS literal_value,
    100 * (literal_value - dated_value) / nullif(dated_value, 0) AS overstated_pct
FROM roster_totals
GROUP BY metric_view, key
