SELECT db, metric, column_name, count(*) AS n_points, min(request_id) AS first_request_id,
    arg_min(if(list_contains(tag_keys, column_name), 'tag', 'field'), arrival) AS column_role,
    min(arrival) = min(first_arrival) AS on_first_point
FROM (SELECT *, unnest(tag_keys || field_keys) AS column_name FROM accepted_points)
JOIN first_points USING (db, metric)
GROUP BY db, metric, column_name
