SELECT db, metric, tags, own_ts AS ts, val, fields
FROM (SELECT *, coalesce(point_ts, ts) AS own_ts FROM accepted_points)
QUALIFY arrival = max(arrival) OVER (PARTITION BY db, metric, tags, own_ts)
