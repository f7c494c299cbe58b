SELECT sender, date_trunc('hour', ts) AS hour_start,
    count(*) FILTER (item = 'request') AS n_requests,
    count(*) FILTER (item = 'entry') AS n_entries,
    count(*) FILTER (item = 'point') AS n_points,
    count(*) FILTER (reason = 'shadowed') AS n_shadowed,
    count(*) FILTER (reason = 'no_service') AS n_no_service,
    count(*) FILTER (reason IN ('reserved_key', 'tag_field_clash')) AS n_rejected,
    count(*) FILTER (item = 'point' AND reason IS NULL) AS n_stored
FROM (
    SELECT sender, ts, 'point' AS item, reason FROM judged_points
    UNION ALL
    SELECT sender, ts, 'entry', NULL FROM sent_entries
    UNION ALL
    SELECT sender, $utc(received_at), 'request', NULL FROM metric_requests
)
GROUP BY sender, hour_start
