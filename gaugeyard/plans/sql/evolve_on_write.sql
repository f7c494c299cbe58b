SELECT db, metric, pair.key AS column_name, n_points AS n_rows,
    count(*) FILTER (pair.value <> '') AS n_filled
FROM (SELECT db, metric, ts, unnest(tag_pairs || field_pairs) AS pair FROM accepted_points)
JOIN first_points USING (db, metric)
GROUP BY db, metric, column_name, n_points
HAVING min(ts) >= TIMESTAMP '2025-03-10 18:00:00'
