SELECT request_id, resource_pos, metric_pos, point_pos, $full_label(tag_pairs) AS tags
FROM offered_points
