SELECT db, metric, column_name, column_role, 'string' AS data_type,
    on_first_point AND column_role = 'tag' AS is_key, NOT on_first_point AS added_later,
    first_request_id
FROM used_columns
UNION ALL
SELECT db, metric, 'ts', 'time', 'timestamp', false, false, first_request_id FROM first_points
UNION ALL
SELECT db, metric, 'val', 'value', 'double', false, false, first_request_id FROM first_points
