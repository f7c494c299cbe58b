SELECT *, $label(tag_pairs) AS tags, $label(field_pairs) AS fields,
    coalesce(map_from_entries(tag_pairs)['host.name'], '') AS host
FROM judged_points
WHERE reason IS NULL
