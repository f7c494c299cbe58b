WITH loads AS (
    SELECT db, host, ts, max(val) AS val
    FROM stored_rows
    WHERE metric = 'process.cpu.utilization' AND isfinite(val) AND host <> ''
    GROUP BY db, host, ts
)
SELECT service,
    CASE
        WHEN l.ts IS NULL OR l.ts < s.ts - INTERVAL 30 MINUTE THEN 'unknown'
        WHEN val < 0.3 THEN 'low'
        WHEN val < 0.7 THEN 'medium'
        ELSE 'high'
    END AS load_band,
    count(*) AS n_spans, count(*) FILTER (is_error) AS n_errors, avg(duration_us) AS avg_us
FROM distinct_spans s
ASOF LEFT JOIN loads l ON l.db = 'metrics_' || s.service AND l.host = s.host AND s.ts >= l.ts
GROUP BY service, load_band
