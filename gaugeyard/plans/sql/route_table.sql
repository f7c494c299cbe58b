SELECT db, metric, count(*) AS n_points, count(DISTINCT kind) AS n_kinds
FROM offered_points
GROUP BY db, metric
