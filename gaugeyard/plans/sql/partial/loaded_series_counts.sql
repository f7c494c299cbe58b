SELECT db, metric, count(*) AS n_rows, count(DISTINCT $label(tag_pairs || key_fields)) AS n_series
FROM (
    SELECT *, list_filter(field_pairs, lambda p: list_contains(first_tag_keys, p.key)) AS key_fields
    FROM accepted_points
    JOIN first_points USING (db, metric)
)
GROUP BY db, metric
