SELECT request_id, resource_pos, metric_pos, point_pos, metric, point_ts, val, "count", scale
FROM sent_points
WHERE kind = 'exponential_histogram' AND NOT shadowed
