WITH kept AS (
    SELECT db, metric, tags, kind, point_ts, "count" AS n, "sum" AS amount,
        coalesce(start_time_unix_nano, 0) AS started,
        coalesce(aggregation_temporality = 1, false) AS is_delta
    FROM accepted_points
    WHERE point_ts IS NOT NULL AND "count" >= 0 AND isfinite("sum")
    QUALIFY arrival = max(arrival) OVER (PARTITION BY db, metric, tags, kind, point_ts)
), steps AS (
    SELECT *, n - lag(n) OVER in_time AS more_n, amount - lag(amount) OVER in_time AS more_amount,
        is_delta OR n < lag(n) OVER in_time OR started <> lag(started) OVER in_time AS is_own
    FROM kept
    WINDOW in_time AS (PARTITION BY db, metric, tags, kind, is_delta ORDER BY point_ts)
)
SELECT db, metric, kind, date_trunc('hour', point_ts) AS hour_start,
    coalesce(sum(if(is_own, n, more_n)), 0)::BIGINT AS n_observations,
    coalesce(sum(if(is_own, amount, more_amount)), 0) AS total,
    total / nullif(n_observations, 0) AS mean_val
FROM steps
GROUP BY db, metric, kind, hour_start
