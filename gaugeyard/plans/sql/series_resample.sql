WITH paired AS (
    SELECT *, lead(ts) OVER in_time AS next_ts, lead(val) OVER in_time AS next_val
    FROM stored_samples
    WINDOW in_time AS (PARTITION BY db, metric, tags ORDER BY ts)
)
SELECT db, metric, tags, grid_ts, val AS carried_val,
    CASE
        WHEN grid_ts = ts THEN val
        WHEN next_ts <= ts + INTERVAL 1 HOUR THEN val + (next_val - val)
            * (epoch_us(grid_ts) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts))
    END AS interpolated_val
FROM (
    SELECT *,
        unnest(range(date_trunc('hour', ts), ts + INTERVAL 1 HOUR, INTERVAL 30 MINUTE)) AS grid_ts
    FROM paired
)
WHERE grid_ts >= ts AND (next_ts IS NULL OR grid_ts < next_ts)
