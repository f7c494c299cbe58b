SELECT *, $last_wins(sent_fields) AS field_pairs,
    metric_pos > min(metric_pos) OVER (PARTITION BY request_id, resource_pos, metric) AS shadowed
FROM (
    SELECT request_id, ts, sender, resource_pos, resource_pairs, service, scope_name, m,
        (row_number() OVER in_entry - 1)::INTEGER AS metric_pos,
        coalesce(m.name, '') AS metric,
        coalesce(m.unit, '') AS unit,
        $text_pairs(m.metadata) AS sent_fields,
        CASE
            WHEN m.gauge IS NOT NULL THEN 'gauge'
            WHEN m.sum IS NOT NULL THEN 'sum'
            WHEN m.histogram IS NOT NULL THEN 'histogram'
            WHEN m.summary IS NOT NULL THEN 'summary'
            WHEN m.exponential_histogram IS NOT NULL THEN 'exponential_histogram'
        END AS kind
    FROM (
        SELECT * EXCLUDE (s), coalesce(s.scope.name, '') AS scope_name,
            unnest(s.metrics) AS m, generate_subscripts(s.metrics, 1) AS place
        FROM (
            SELECT * EXCLUDE (entry), unnest(entry.scope_metrics) AS s,
                generate_subscripts(entry.scope_metrics, 1) AS scope_pos
            FROM sent_entries
        )
    )
    WINDOW in_entry AS (PARTITION BY request_id, resource_pos ORDER BY scope_pos, place)
)
