SELECT request_id, resource_pos, metric_pos, point_pos, metric, kind, val, point_ts,
    $label(resource_pairs) AS resource_attrs, $full_label(point_pairs) AS point_attrs,
    $full_label(field_pairs) AS metadata
FROM sent_points
WHERE NOT shadowed
