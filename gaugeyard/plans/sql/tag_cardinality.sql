WITH usage AS (
    SELECT db, metric, pair.key AS tag_key, count(*) AS n_rows,
        count(DISTINCT pair.value) AS n_values
    FROM (SELECT db, metric, unnest(tag_pairs) AS pair FROM stored_rows)
    WHERE pair.value <> ''
    GROUP BY db, metric, tag_key
)
SELECT db, metric, tag_key, n_rows, n_values, count(DISTINCT tags) AS n_series,
    count(DISTINCT $label(rest)) AS n_series_without
FROM (
    SELECT *, list_filter(tag_pairs, lambda p: p.key <> tag_key) AS rest
    FROM usage
    JOIN (SELECT DISTINCT db, metric, tags, tag_pairs FROM stored_rows) USING (db, metric)
)
GROUP BY db, metric, tag_key, n_rows, n_values
