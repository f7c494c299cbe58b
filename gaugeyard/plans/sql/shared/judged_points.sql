SELECT *,
    CASE
        WHEN shadowed THEN 'shadowed'
        WHEN service IS NULL THEN 'no_service'
        WHEN reserved_key IS NOT NULL THEN 'reserved_key'
        WHEN clashing_key IS NOT NULL THEN 'tag_field_clash'
    END AS reason
FROM (
    SELECT *, $keys(tag_pairs) AS tag_keys, $keys(field_pairs) AS field_keys,
        list_min(list_intersect($keys(tag_pairs || field_pairs), ['ts', 'val'])) AS reserved_key,
        list_min(list_intersect($keys(tag_pairs), $keys(field_pairs))) AS clashing_key
    FROM (
        SELECT *, 'metrics_' || service AS db, $last_wins(both_pairs) AS tag_pairs,
            row_number() OVER (ORDER BY request_id, resource_pos, metric_pos, point_pos) AS arrival
        FROM (SELECT *, resource_pairs || point_pairs AS both_pairs FROM sent_points)
    )
)
