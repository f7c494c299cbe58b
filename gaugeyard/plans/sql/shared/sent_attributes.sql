SELECT attr_level, coalesce(e.key, '') AS attr_key,
    CASE
        WHEN e.value.string_value IS NOT NULL THEN 'string'
        WHEN e.value.bool_value IS NOT NULL THEN 'bool'
        WHEN e.value.int_value IS NOT NULL THEN 'int'
        WHEN e.value.double_value IS NOT NULL THEN 'double'
        WHEN e.value.bytes_value IS NOT NULL THEN 'bytes'
        WHEN e.value.array_value IS NOT NULL THEN 'array'
        WHEN e.value.kvlist_value IS NOT NULL THEN 'kvlist'
        ELSE 'unset'
    END AS value_type,
    $value_text(e.value) AS value_text
FROM (
    SELECT 'resource' AS attr_level, unnest(entry.resource.attributes) AS e FROM sent_entries
    UNION ALL
    SELECT 'metadata', unnest(m.metadata) FROM sent_metrics
    UNION ALL
    SELECT 'point', unnest(attributes) FROM sent_points
)
