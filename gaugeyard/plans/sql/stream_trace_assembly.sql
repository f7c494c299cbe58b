SELECT s.trace_id, count(*) AS n_spans, count(*) FILTER (s.is_error) AS n_errors,
    count(*) FILTER (s.parent_id IS NULL) AS n_roots,
    count(*) FILTER (s.parent_id IS NOT NULL AND p.span_id IS NULL) AS n_orphans,
    count(DISTINCT nullif(s.service, '')) AS n_services,
    min(s.ts) AS start_ts, max(s.end_ts) AS end_ts, n_roots = 1 AND n_orphans = 0 AS is_complete
FROM distinct_spans s
LEFT JOIN distinct_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_id
GROUP BY s.trace_id
