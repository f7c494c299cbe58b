SELECT db, metric, date_trunc('hour', ts) AS hour_start,
    count(*) - count(reason) AS n_rows, count(reason) AS n_rejected,
    $finite_sum(CASE WHEN reason IS NULL THEN val END) AS sum_val
FROM offered_points
GROUP BY db, metric, hour_start
