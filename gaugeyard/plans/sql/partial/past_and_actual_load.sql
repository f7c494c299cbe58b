WITH loads AS (
    SELECT db, tags, date_trunc('hour', ts) AS hour_start, val
    FROM stored_rows
    WHERE metric = 'process.cpu.utilization' AND isfinite(val)
), trained AS (
    SELECT db, tags, avg(val) AS baseline_val
    FROM loads
    WHERE hour_start < TIMESTAMP '2025-03-10 00:00:00'
    GROUP BY db, tags
    HAVING count(DISTINCT hour_start) >= 48
)
SELECT db, tags, hour_start, baseline_val, avg(val) AS actual_val
FROM (
    SELECT *, TIMESTAMP '2025-03-10 00:00:00' + to_hours(unnest(range(12))) AS hour_start
    FROM trained
)
LEFT JOIN loads USING (db, tags, hour_start)
GROUP BY db, tags, hour_start, baseline_val
