SELECT db, metric, date_trunc('hour', ts) AS hour_start, count(*) AS n_values, sum(val) AS sum_val,
    min(val) AS min_val, max(val) AS max_val, avg(val) AS avg_val,
    count(*) FILTER (is_new) AS n_merged
FROM (
    SELECT db, metric, ts, val, false AS is_new FROM stored_rows
    UNION ALL
    SELECT db, metric, coalesce(point_ts, ts), val, true FROM accepted_points
)
WHERE isfinite(val)
GROUP BY db, metric, hour_start
