SELECT db, metric, ts::DATE AS day_date, count(*) AS n_rows, count(DISTINCT tags) AS n_series,
    $finite_sum(val) AS sum_val
FROM stored_rows
GROUP BY db, metric, day_date
