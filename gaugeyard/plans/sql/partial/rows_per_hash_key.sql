SELECT db, metric, $label(key_pairs) AS key_label, count(*) AS n_rows,
    if(partition_num > 0, partition_num, 4) AS n_partitions
FROM (
    SELECT *, list_filter(tag_pairs, lambda p: list_contains(key_tags, p.key)) AS key_pairs
    FROM stored_rows
    LEFT JOIN store_tables USING (db, metric)
)
GROUP BY db, metric, key_label, n_partitions
