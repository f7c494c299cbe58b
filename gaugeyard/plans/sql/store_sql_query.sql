WITH hourly AS (
    SELECT metric, host, date_trunc('hour', ts) AS hour_start,
        count(*) AS n, avg(val) AS mean, max(val) AS peak
    FROM stored_rows
    WHERE db = 'metrics_checkout' AND isfinite(val)
    GROUP BY metric, host, hour_start
)
SELECT host, hour_start, cpu.n AS n_cpu, cpu.mean AS avg_cpu, used.peak AS max_memory
FROM (SELECT * FROM hourly WHERE metric = 'process.cpu.utilization') cpu
LEFT JOIN (SELECT * FROM hourly WHERE metric = 'process.memory.usage') used USING (host, hour_start)
