SELECT trace_id, span_id, route_key, target_table FROM routed_spans WHERE key_scope = 'status_code'
