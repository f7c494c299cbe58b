SELECT db, metric, column_name, n_points, first_request_id
FROM used_columns
JOIN store_tables USING (db, metric)
WHERE column_role = 'field'
    AND NOT list_contains(coalesce(key_tags, []) || coalesce(field_names, []), column_name)
