WITH all_rows AS (
    SELECT db, metric, tag_pairs || field_pairs AS pairs, true AS is_old FROM stored_rows
    UNION ALL
    SELECT db, metric, tag_pairs || field_pairs, false FROM accepted_points
), mentions AS (
    SELECT db, metric, pair.key AS column_name, pair.value <> '' AS is_filled, is_old
    FROM (SELECT *, unnest(pairs) AS pair FROM all_rows)
    UNION ALL
    SELECT db, metric, unnest(list_concat(key_tags, field_names)), false, true FROM store_tables
), all_columns AS (
    SELECT db, metric, column_name, bool_or(is_old) AS old_column,
        count(*) FILTER (is_filled) AS n_filled
    FROM mentions
    GROUP BY db, metric, column_name
), all_tables AS (
    SELECT db, metric, coalesce(n_rows, 0) AS n_rows, key_tags,
        listed.db IS NOT NULL OR had_rows AS old_table
    FROM (
        SELECT db, metric, count(*) AS n_rows, bool_or(is_old) AS had_rows
        FROM all_rows
        GROUP BY db, metric
    )
    FULL JOIN store_tables listed USING (db, metric)
)
SELECT db, metric, column_name,
    CASE WHEN old_column THEN 'existing' WHEN old_table THEN 'added' ELSE 'new_table' END AS origin,
    coalesce(list_contains(if(old_table, key_tags, first_tag_keys), column_name), false) AS is_key,
    n_rows, n_filled
FROM all_columns
JOIN all_tables USING (db, metric)
LEFT JOIN first_points USING (db, metric)
