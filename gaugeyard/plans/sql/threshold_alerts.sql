WITH judged AS (
    SELECT *, val > if(metric = 'gateway.queue.depth', 700, 0.9)::DOUBLE AS is_above
    FROM stored_samples
    WHERE metric IN ('process.cpu.utilization', 'gateway.queue.depth')
), linked AS (
    SELECT *,
        lag(is_above) OVER in_time AND ts <= lag(ts) OVER in_time + INTERVAL 40 MINUTE AS goes_on
    FROM judged
    WINDOW in_time AS (PARTITION BY db, metric, tags ORDER BY ts)
)
SELECT db, metric, tags, min(ts) AS start_ts, list(ts ORDER BY ts)[3] AS fired_ts,
    max(ts) AS end_ts, count(*) AS n_samples, max(val) AS peak_val
FROM (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY db, metric, tags ORDER BY ts) AS episode
    FROM linked
    WHERE is_above
)
GROUP BY db, metric, tags, episode
HAVING count(*) >= 3
