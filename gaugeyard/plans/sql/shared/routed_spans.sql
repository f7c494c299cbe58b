SELECT * EXCLUDE (target_table), coalesce(target_table, 'spans') AS target_table,
    rules.target_table IS NOT NULL AS by_rule,
    list_distinct(['trace_id', 'span_id'] || CASE
        WHEN rules.target_table IS NULL THEN ['service.name']
        ELSE coalesce(span_dimensions, [])
    END) AS tag_keys
FROM (
    SELECT *,
        coalesce(CASE key_scope
            WHEN 'name' THEN name
            WHEN 'kind' THEN kind
            WHEN 'parent_span_id' THEN parent_span_id
            WHEN 'status_code' THEN status_code
            WHEN 'context.trace_id' THEN trace_id
            WHEN 'context.span_id' THEN span_id
            ELSE attributes[key_scope[length('attributes.') + 1:]]
        END, '') AS route_key
    FROM (
        SELECT *, unnest((
            SELECT list_distinct(list_concat(
                list(key_scope), ['name', 'kind', 'status_code', 'attributes.messaging.system']
            ))
            FROM span_rules
        )) AS key_scope
        FROM trace_spans
    )
)
LEFT JOIN span_rules rules USING (key_scope, route_key)
