SELECT DISTINCT trace_id, span_id, nullif(parent_span_id, '') AS parent_id,
    coalesce(name, '') AS span_name,
    coalesce(resource_attrs['service.name'], '') AS service,
    coalesce(resource_attrs['host.name'], '') AS host,
    coalesce(status_code = 'ERROR', false) AS is_error,
    $utc(ts) AS ts, $utc(end_ts) AS end_ts,
    CASE WHEN end_ts >= ts THEN epoch_us(end_ts) - epoch_us(ts) END AS duration_us
FROM trace_spans
