SELECT db, metric,
    count(*) FILTER (outcome = 'stored') AS n_stored,
    count(*) FILTER (outcome = 'clash') AS n_clash,
    count(*) FILTER (outcome = 'late_tag') AS n_late_tag,
    count(*) FILTER (outcome = 'abandoned') AS n_abandoned,
    $finite_sum(stored_val) AS sum_val
FROM (
    SELECT *, CASE WHEN outcome = 'stored' THEN coalesce(as_double, "sum", 0) END AS stored_val
    FROM strict_points
)
GROUP BY db, metric
