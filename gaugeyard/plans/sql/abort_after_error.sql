SELECT request_id, resource_pos, metric_pos, point_pos, db, metric, val
FROM offered_points
QUALIFY count(reason) OVER (PARTITION BY request_id, resource_pos ORDER BY arrival) = 0
