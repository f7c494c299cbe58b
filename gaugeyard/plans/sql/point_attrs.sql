SELECT request_id, resource_pos, metric_pos, point_pos, $full_label(point_pairs) AS point_attrs
FROM sent_points
WHERE NOT shadowed
