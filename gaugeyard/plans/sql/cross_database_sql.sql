WITH cpu AS (
    SELECT db, coalesce(tag_map['zone'], '') AS zone, date_trunc('hour', ts) AS hour_start,
        count(*) AS n_cpu, avg(val) AS avg_cpu
    FROM stored_rows
    WHERE metric = 'process.cpu.utilization' AND isfinite(val)
    GROUP BY ALL
), depth AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_depth, max(val) AS max_depth
    FROM stored_rows
    WHERE db = 'metrics_edge-gateway' AND metric = 'gateway.queue.depth' AND isfinite(val)
    GROUP BY ALL
)
SELECT db, zone, hour_start, n_cpu, avg_cpu, coalesce(n_depth, 0) AS n_depth, max_depth
FROM cpu
LEFT JOIN depth USING (hour_start)
