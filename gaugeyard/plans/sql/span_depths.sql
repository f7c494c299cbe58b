WITH RECURSIVE placed AS (
    SELECT trace_id, span_id, if(parent_id IS NULL, 'rooted', 'orphaned') AS state,
        span_id AS top_span_id, 0 AS depth
    FROM distinct_spans s
    ANTI JOIN distinct_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_id
    UNION ALL
    SELECT s.trace_id, s.span_id, state, top_span_id, depth + 1
    FROM placed p
    JOIN distinct_spans s ON p.trace_id = s.trace_id AND p.span_id = s.parent_id
)
SELECT trace_id, span_id, coalesce(state, 'looped') AS link_state, top_span_id, depth
FROM distinct_spans
LEFT JOIN placed USING (trace_id, span_id)
