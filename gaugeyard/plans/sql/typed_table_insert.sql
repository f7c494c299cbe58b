WITH given AS (
    SELECT 'plant.readings' AS table_name, ts, ['ts', 'sid', 'value', 'flag'] AS names,
        ['timestamp', 'bigint', 'float', 'tinyint'] AS kinds,
        [epoch_us(ts)::TEXT, sid::TEXT, (value + 0)::TEXT, flag::TEXT] AS cells
    FROM sensor_readings
    UNION ALL
    SELECT 'history.points', ts, ['db', 'metric', 'ts', 'val'],
        ['string', 'string', 'timestamp', 'double'],
        [db, metric, epoch_us(ts)::TEXT, (val + 0)::TEXT]
    FROM stored_points
    UNION ALL
    SELECT 'tracing.spans', ts,
        ['trace_id', 'span_id', 'parent_span_id', 'name', 'kind', 'status_code', 'note']
            || ['ts', 'end_ts'],
        repeat(['string'], 7) || ['timestamp', 'timestamp'],
        [trace_id, span_id, parent_span_id, name, kind, status_code, '']
            || [epoch_us(ts)::TEXT, epoch_us(end_ts)::TEXT]
    FROM trace_spans
)
SELECT table_name, column_name, data_type, count(ts) AS n_rows,
    count(ts) FILTER (cell IS NULL) AS n_null,
    count(DISTINCT cell) FILTER (ts IS NOT NULL) AS n_distinct, count(ts) AS affected_rows,
    (count(ts) < count(*))::BIGINT AS n_refused
FROM (
    SELECT table_name, ts, unnest(names) AS column_name, unnest(kinds) AS data_type,
        unnest(cells) AS cell
    FROM given
)
GROUP BY table_name, column_name, data_type
