WITH all_rows AS (
    SELECT db, metric, val, tag_pairs, field_pairs, true AS is_old FROM stored_rows
    UNION ALL
    SELECT db, metric, val, tag_pairs, field_pairs, false FROM accepted_points
), layouts AS (
    SELECT db, metric, partition_num,
        coalesce(if(listed.db IS NOT NULL OR had_rows, key_tags, first_tag_keys), []) AS old_keys,
        list_distinct(old_keys || sent_keys) AS new_keys, len(new_keys) > len(old_keys) AS rekeyed
    FROM (
        SELECT db, metric, bool_or(is_old) AS had_rows,
            flatten(list(DISTINCT $keys(tag_pairs))) AS sent_keys
        FROM all_rows
        GROUP BY db, metric
    )
    LEFT JOIN store_tables listed USING (db, metric)
    LEFT JOIN first_points USING (db, metric)
)
SELECT db, metric, $label(key_pairs) AS key_label, rekeyed, len(new_keys) AS n_keys,
    if(rekeyed, 6, if(partition_num > 0, partition_num, 4)) AS n_partitions, count(*) AS n_rows,
    $finite_sum(val) AS sum_val
FROM (
    SELECT *,
        list_filter(tag_pairs || field_pairs, lambda p: list_contains(new_keys, p.key)) AS key_pairs
    FROM all_rows
    JOIN layouts USING (db, metric)
)
GROUP BY db, metric, key_label, rekeyed, n_keys, n_partitions
