SELECT request_id, resource_pos, metric_pos, point_pos, db, metric, val,
    $full_label(tag_pairs) AS tags, $full_label(field_pairs) AS fields, reason,
    coalesce(reserved_key, clashing_key) AS bad_key
FROM offered_points
WHERE reason IS NOT NULL
