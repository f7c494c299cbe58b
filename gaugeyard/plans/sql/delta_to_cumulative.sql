SELECT db, metric, tags, point_ts, val AS delta_val,
    sum(val) OVER (PARTITION BY db, metric, tags ORDER BY point_ts) AS running_val
FROM (
    SELECT * FROM counter_points
    WHERE aggregation_temporality = 1
    QUALIFY arrival = max(arrival) OVER (PARTITION BY db, metric, tags, point_ts)
)
