SELECT db, metric, count(*) AS n_rows, count(DISTINCT tags) AS n_series,
    $finite_sum(val) AS sum_val, count(*) FILTER (NOT isfinite(val)) AS n_not_finite
FROM accepted_points
GROUP BY db, metric
