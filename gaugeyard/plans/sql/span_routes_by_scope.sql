SELECT key_scope, target_table, by_rule, count(*) AS n_rows, count(DISTINCT route_key) AS n_keys
FROM routed_spans
WHERE key_scope IN (SELECT key_scope FROM span_rules)
GROUP BY key_scope, target_table, by_rule
