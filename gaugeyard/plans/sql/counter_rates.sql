WITH kept AS (
    SELECT * FROM counter_points
    WHERE aggregation_temporality = 2 AND is_monotonic
    QUALIFY arrival = max(arrival) OVER (PARTITION BY db, metric, tags, point_ts)
), steps AS (
    SELECT *, val - lag(val) OVER in_time AS rise,
        val < lag(val) OVER in_time OR started <> lag(started) OVER in_time AS is_reset,
        epoch_us(point_ts) - epoch_us(lag(point_ts) OVER in_time) AS us
    FROM kept
    WINDOW in_time AS (PARTITION BY db, metric, tags ORDER BY point_ts)
)
SELECT db, metric, tags, date_trunc('hour', point_ts) AS hour_start, count(*) AS n_steps,
    count(*) FILTER (is_reset) AS n_resets, sum(if(is_reset, val, rise)) AS increase,
    increase / (sum(us) / 1e6) AS rate
FROM steps
WHERE us IS NOT NULL
GROUP BY db, metric, tags, hour_start
