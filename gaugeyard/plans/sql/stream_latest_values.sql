SELECT db, metric, tags, own_ts AS point_ts, val, fields, request_id
FROM (SELECT *, coalesce(point_ts, ts) AS own_ts FROM accepted_points)
QUALIFY row_number() OVER (PARTITION BY db, metric, tags ORDER BY own_ts DESC, arrival DESC) = 1
