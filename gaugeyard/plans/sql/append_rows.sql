SELECT db, metric, ts::DATE AS day_date, count(*) AS n_rows, $finite_sum(val) AS sum_val
FROM accepted_points
GROUP BY db, metric, day_date
