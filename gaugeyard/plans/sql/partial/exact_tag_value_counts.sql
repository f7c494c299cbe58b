SELECT pair.key, pair.value, count(*) AS n_rows,
    sum(count(*)) OVER (PARTITION BY pair.key) AS n_key_rows
FROM (SELECT unnest(tag_pairs) AS pair FROM stored_rows)
WHERE pair.value <> ''
GROUP BY pair.key, pair.value
