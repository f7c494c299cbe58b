SELECT db, metric, tags, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    $finite_sum(val) AS sum_val
FROM accepted_points
GROUP BY db, metric, tags
