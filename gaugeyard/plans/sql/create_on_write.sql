SELECT db, metric, listed.db IS NULL AS is_new,
    coalesce(len(if(is_new, first_tag_keys, key_tags)), 0)::INTEGER AS n_key_tags,
    len(list_distinct(list_concat([], key_tags, field_names, used)))::INTEGER AS n_columns,
    if(partition_num > 0, partition_num, 4) AS n_partitions,
    if(listed.ttl_hours > 0, listed.ttl_hours, 24) AS ttl_hours
FROM first_points
JOIN (
    SELECT db, metric, list(column_name) AS used FROM used_columns GROUP BY ALL
) USING (db, metric)
FULL JOIN store_tables listed USING (db, metric)
