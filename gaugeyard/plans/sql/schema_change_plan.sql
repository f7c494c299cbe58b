SELECT db, NULL AS metric, NULL AS column_name, 'create_database' AS change_type,
    sum(n_points)::BIGINT AS n_points, min(first_request_id) AS first_request_id
FROM first_points
ANTI JOIN store_tables USING (db)
GROUP BY db
UNION ALL
SELECT db, metric, NULL, 'create_table', n_points, first_request_id
FROM first_points
ANTI JOIN store_tables USING (db, metric)
UNION ALL
SELECT db, metric, column_name,
    CASE
        WHEN listed.db IS NULL AND on_first_point AND column_role = 'tag' THEN 'key_tag'
        ELSE 'add_' || column_role
    END,
    n_points, first_request_id
FROM used_columns
LEFT JOIN store_tables listed USING (db, metric)
WHERE NOT list_contains(coalesce(key_tags, []) || coalesce(field_names, []), column_name)
