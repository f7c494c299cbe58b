SELECT db, metric, count(*) AS n_points, min(arrival) AS first_arrival,
    min(request_id) AS first_request_id, arg_min(tag_keys, arrival) AS first_tag_keys
FROM accepted_points
GROUP BY db, metric
