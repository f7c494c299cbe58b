SELECT db, metric,
    count(*) FILTER (outcome = 'stored') AS n_first,
    count(*) FILTER (outcome <> 'stored' AND reason IS NULL) AS n_recovered,
    count(reason) AS n_quarantined,
    $finite_sum(CASE WHEN reason IS NULL THEN val END) AS sum_val
FROM strict_points
GROUP BY db, metric
