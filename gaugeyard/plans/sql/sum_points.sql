SELECT request_id, resource_pos, metric_pos, point_pos, metric, point_ts, val,
    aggregation_temporality, is_monotonic
FROM sent_points
WHERE kind = 'sum' AND NOT shadowed
