SELECT db, metric, tags, resolution, date_trunc(resolution, ts)::TIMESTAMP AS period_start,
    count(*) AS n_rows, count(v) AS n_values, min(v) AS min_val, max(v) AS max_val,
    avg(v) AS avg_val, last(v ORDER BY ts, v) FILTER (v IS NOT NULL) AS last_val
FROM (
    SELECT *, unnest(['hour', 'day']) AS resolution, CASE WHEN isfinite(val) THEN val END AS v
    FROM stored_rows
)
GROUP BY db, metric, tags, resolution, period_start
