SELECT db, metric, column_name, column_role, on_first_point AND column_role = 'tag' AS is_key,
    n_points
FROM used_columns
