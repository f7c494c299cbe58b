SELECT parent.service AS caller, child.service AS callee, count(*) AS n_calls,
    count(*) FILTER (child.is_error) AS n_errors, count(DISTINCT child.trace_id) AS n_traces,
    avg(child.duration_us) AS avg_us
FROM distinct_spans child
JOIN distinct_spans parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_id
WHERE parent.service <> child.service
GROUP BY caller, callee
