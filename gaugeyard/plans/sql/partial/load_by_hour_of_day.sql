SELECT db, tags, list(mean ORDER BY hour_of_day) AS means
FROM (
    SELECT db, tags, hour(ts) AS hour_of_day, avg(val) AS mean
    FROM stored_rows
    WHERE metric = 'process.cpu.utilization' AND isfinite(val)
    GROUP BY db, tags, hour_of_day
)
GROUP BY db, tags
HAVING count(*) = 24 AND avg(mean) > 0
