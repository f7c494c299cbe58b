SELECT request_id, $utc(received_at) AS received_at, sender,
    coalesce(len(resource_metrics), 0)::INTEGER AS n_entries,
    coalesce(scopes, 0)::INTEGER AS n_scopes, coalesce(metrics, 0)::INTEGER AS n_metrics
FROM metric_requests
LEFT JOIN (
    SELECT request_id, sum(len(entry.scope_metrics)) AS scopes FROM sent_entries GROUP BY ALL
) USING (request_id)
LEFT JOIN (SELECT request_id, count(*) AS metrics FROM sent_metrics GROUP BY ALL) USING (request_id)
