WITH gauges AS (
    SELECT *, hour(ts) AS hour_of_day, ts < TIMESTAMP '2025-03-10 00:00:00' AS is_past
    FROM stored_samples
    WHERE metric IN ('process.cpu.utilization', 'link.signal.strength', 'gateway.queue.depth')
), compared AS (
    SELECT *
    FROM gauges
    JOIN (
        SELECT db, metric, tags, hour_of_day,
            list(val ORDER BY val)[(count(*) + 1) // 2] AS expected_val
        FROM gauges
        WHERE is_past
        GROUP BY db, metric, tags, hour_of_day
    ) USING (db, metric, tags, hour_of_day)
), spreads AS (
    SELECT db, metric, tags, list_sort(list(abs(val - expected_val)))[(count(*) + 1) // 2] AS spread
    FROM compared
    WHERE is_past
    GROUP BY db, metric, tags
    HAVING count(*) >= 100
)
SELECT db, metric, tags, ts, val, expected_val, spread, (val - expected_val) / spread AS score
FROM compared
JOIN spreads USING (db, metric, tags)
WHERE NOT is_past AND spread > 0 AND abs(score) > 6
