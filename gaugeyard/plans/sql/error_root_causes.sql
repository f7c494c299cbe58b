WITH RECURSIVE errors AS (
    SELECT * FROM distinct_spans WHERE is_error
), chains AS (
    SELECT service, span_name, trace_id, parent_id, service AS service_hit, [span_id] AS visited
    FROM errors e
    ANTI JOIN errors c ON c.trace_id = e.trace_id AND c.parent_id = e.span_id
    UNION ALL
    SELECT c.service, c.span_name, p.trace_id, p.parent_id, p.service, visited || [p.span_id]
    FROM chains c
    JOIN errors p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id
    WHERE NOT list_contains(visited, p.span_id)
)
SELECT service, span_name, count(*) FILTER (len(visited) = 1) AS n_origins,
    count(*) FILTER (parent_id IS NULL) AS n_reached_root, max(len(visited))::INTEGER AS max_chain,
    count(DISTINCT service_hit) AS n_services_hit
FROM chains
GROUP BY service, span_name
