SELECT db, metric, tags, point_ts, val, request_id
FROM accepted_points
QUALIFY point_ts IS NULL
    OR arrival = min(arrival) OVER (PARTITION BY db, metric, tags, point_ts, val)
