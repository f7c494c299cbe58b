SELECT request_id, resource_pos, metric_pos, point_pos, metric, point_ts, val, "count"
FROM sent_points
WHERE kind = 'histogram' AND NOT shadowed
