SELECT db, metric, count(*) FILTER (is_kept) AS n_kept, min(ts) FILTER (is_kept) AS oldest_ts,
    count(*) FILTER (NOT is_kept) AS n_expired
FROM (
    SELECT *,
        ts >= (SELECT $utc(max(received_at)) FROM metric_requests) - INTERVAL 6 HOUR AS is_kept
    FROM accepted_points
)
GROUP BY db, metric
