SELECT db, metric, 24 AS ttl_hours, count(*) FILTER (NOT is_kept) AS n_expired,
    count(*) FILTER (is_kept) AS n_kept, min(ts) FILTER (is_kept) AS oldest_ts
FROM (SELECT *, ts >= TIMESTAMP '2025-03-11 06:00:00' AS is_kept FROM accepted_points)
GROUP BY db, metric
