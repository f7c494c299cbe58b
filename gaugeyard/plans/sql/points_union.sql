SELECT metric, kind, count(*) AS n_points, $finite_sum(val) AS sum_val
FROM sent_points
WHERE NOT shadowed
GROUP BY metric, kind
