SELECT *, $label(tag_pairs) AS tags
FROM (
    SELECT db, metric, $utc(ts) AS ts, val, tags AS tag_map,
        coalesce(tags['host.name'], '') AS host,
        coalesce(map_entries(tags), []) AS tag_pairs,
        coalesce(map_entries(field_values), []) AS field_pairs
    FROM stored_points
)
