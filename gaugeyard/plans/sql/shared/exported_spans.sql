SELECT key_scope, target_table, trace_id, span_id, $utc(ts) AS ts,
    list_filter(pairs, lambda p: list_contains(tag_keys, p.key)) AS tag_pairs,
    list_filter(pairs, lambda p: NOT list_contains(tag_keys, p.key)) AS field_pairs
FROM (
    SELECT *,
        list_transform(list_distinct(list_concat(tag_keys, span_fields)), lambda k: {
            'key': k,
            'value': coalesce(CASE
                WHEN k = 'trace_id' THEN trace_id
                WHEN k = 'span_id' THEN span_id
                WHEN map_contains(attributes, k) THEN attributes[k]
                ELSE resource_attrs[k]
            END, '')
        }) AS pairs
    FROM routed_spans
)
