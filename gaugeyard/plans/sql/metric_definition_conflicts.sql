SELECT db, metric, kind, unit, count(*) AS n_points,
    count(*) / sum(count(*)) OVER (PARTITION BY db, metric) AS share,
    min(request_id) AS first_request_id,
    row_number() OVER (PARTITION BY db, metric ORDER BY count(*) DESC, kind, unit) = 1 AS is_main
FROM accepted_points
GROUP BY db, metric, kind, unit
QUALIFY count(*) OVER (PARTITION BY db, metric) > 1
