SELECT db, metric, ts::DATE AS day_date,
    day_date < (SELECT max($utc(received_at))::DATE FROM metric_requests) AS is_closed,
    count(*) AS n_rows, count(DISTINCT tags) AS n_series, $finite_sum(val) AS sum_val
FROM accepted_points
GROUP BY db, metric, day_date
