WITH marked AS (
    SELECT *, date_trunc('hour', ts) AS hour_start,
        db = 'metrics_edge-gateway' AND metric = 'gateway.queue.depth' AS is_target
    FROM stored_rows
    WHERE isfinite(val)
)
SELECT db, metric, tags, count(*) AS n_hours,
    CASE
        WHEN max(x) - min(x) > 1e-9 * max(abs(x)) AND max(y) - min(y) > 1e-9 * max(abs(y))
        THEN corr(x, y)
    END AS correlation
FROM (
    SELECT db, metric, tags, hour_start, avg(val) AS x FROM marked WHERE NOT is_target GROUP BY ALL
)
JOIN (SELECT hour_start, avg(val) AS y FROM marked WHERE is_target GROUP BY ALL) USING (hour_start)
GROUP BY db, metric, tags
HAVING count(*) >= 24
