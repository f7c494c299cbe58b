SELECT *, map_from_entries(resource_pairs)['service.name'] AS service
FROM (
    SELECT *, $last_wins(filled_pairs) AS resource_pairs
    FROM (
        SELECT *,
            list_filter($text_pairs(entry.resource.attributes), lambda p: p.value <> '')
                AS filled_pairs
        FROM (
            SELECT request_id, $utc(received_at) AS ts, sender, unnest(resource_metrics) AS entry,
                (generate_subscripts(resource_metrics, 1) - 1)::INTEGER AS resource_pos
            FROM metric_requests
        )
    )
)
