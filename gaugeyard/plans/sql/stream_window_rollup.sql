SELECT db, metric,
    time_bucket(INTERVAL 15 MINUTE, point_ts) - to_minutes(earlier) AS window_start,
    count(*) FILTER (NOT is_late) AS n_values, avg(val) FILTER (NOT is_late) AS avg_val,
    max(val) FILTER (NOT is_late) AS max_val, count(*) FILTER (is_late) AS n_late
FROM (
    SELECT *, ts > point_ts + INTERVAL 2 HOUR AS is_late, unnest([0, 15, 30, 45]) AS earlier
    FROM accepted_points
    WHERE point_ts IS NOT NULL AND isfinite(val)
)
GROUP BY db, metric, window_start
