SELECT request_id, resource_pos, metric_pos, point_pos, metric, point_ts, val
FROM sent_points
WHERE kind = 'gauge' AND NOT shadowed
