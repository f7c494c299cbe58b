SELECT request_id, resource_pos, metric_pos, point_pos, service, metric, reason,
    CASE reason
        WHEN 'reserved_key' THEN reserved_key
        WHEN 'tag_field_clash' THEN clashing_key
    END AS bad_key
FROM judged_points
WHERE reason IS NOT NULL
