WITH paired AS (
    SELECT *, val < 0.8::DOUBLE * lag(val) OVER (PARTITION BY db, tags ORDER BY ts) AS restarts,
        (epoch_us(ts) - epoch_us(TIMESTAMP '2025-03-11 12:00:00')) / 3.6e9 AS hours
    FROM stored_samples
    WHERE metric = 'process.memory.usage' AND ts < TIMESTAMP '2025-03-10 12:00:00'
)
SELECT db, tags, min(ts) AS since_ts, count(*) AS n_samples,
    regr_slope(val, hours) AS slope_per_hour, regr_intercept(val, hours) AS projected_val
FROM (
    SELECT * FROM paired
    QUALIFY ts >= coalesce(max(ts) FILTER (restarts) OVER (PARTITION BY db, tags), ts)
)
GROUP BY db, tags
HAVING count(*) >= 12
