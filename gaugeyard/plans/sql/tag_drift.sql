SELECT db, metric, pair.key AS tag_key, count(*) AS n_rows, count(DISTINCT pair.value) AS n_values,
    count(DISTINCT nullif(host, '')) AS n_hosts, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT db, metric, host, ts, unnest(tag_pairs) AS pair FROM accepted_points)
JOIN first_points USING (db, metric)
LEFT JOIN store_tables listed USING (db, metric)
WHERE NOT list_contains(if(listed.db IS NULL, first_tag_keys, coalesce(key_tags, [])), pair.key)
GROUP BY db, metric, tag_key
