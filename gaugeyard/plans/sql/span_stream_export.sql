SELECT target_table, $label(other_tags) AS dimensions, count(*) AS n_rows,
    count(DISTINCT (trace_id, span_id)) AS n_spans, count(*) FILTER (fields <> '') AS n_with_fields
FROM (
    SELECT *, $label(field_pairs) AS fields,
        list_filter(tag_pairs, lambda p: p.key NOT IN ('trace_id', 'span_id')) AS other_tags
    FROM exported_spans
    WHERE key_scope = 'attributes.messaging.system'
)
GROUP BY target_table, dimensions
