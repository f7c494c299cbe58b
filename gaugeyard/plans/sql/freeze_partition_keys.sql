SELECT db, metric, (generate_subscripts(first_tag_keys, 1) - 1)::INTEGER AS key_pos,
    unnest(list_sort(first_tag_keys)) AS tag_key, first_request_id
FROM first_points
