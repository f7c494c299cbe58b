SELECT db, metric, tags, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM (
    SELECT db, metric, tags, ts, false AS is_new FROM stored_rows
    UNION ALL
    SELECT db, metric, tags, ts, true FROM accepted_points
)
GROUP BY db, metric, tags
