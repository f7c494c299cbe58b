SELECT request_id, resource_pos, metric_pos, point_pos, ts, point_ts FROM offered_points
