WITH RECURSIVE last_children AS (
    SELECT * FROM distinct_spans
    WHERE duration_us IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id, parent_id ORDER BY end_ts DESC, span_id) = 1
), walked AS (
    SELECT trace_id, span_id AS root_span_id, span_id, service, duration_us, 0 AS depth
    FROM distinct_spans
    WHERE parent_id IS NULL AND duration_us IS NOT NULL
    UNION ALL
    SELECT c.trace_id, root_span_id, c.span_id, c.service, c.duration_us, depth + 1
    FROM walked p
    JOIN last_children c ON p.trace_id = c.trace_id AND p.span_id = c.parent_id
)
SELECT trace_id, root_span_id, count(*)::INTEGER AS n_path_spans,
    arg_max(span_id, depth) AS leaf_span_id,
    first(span_id ORDER BY own_us DESC, depth) AS slowest_span_id,
    first(service ORDER BY own_us DESC, depth) AS slowest_service,
    max(own_us) AS slowest_own_us
FROM (
    SELECT *, greatest(duration_us - lead(duration_us, 1, 0) OVER downwards, 0) AS own_us
    FROM walked
    WINDOW downwards AS (PARTITION BY trace_id, root_span_id ORDER BY depth)
)
GROUP BY trace_id, root_span_id
