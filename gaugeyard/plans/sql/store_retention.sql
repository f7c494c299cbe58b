SELECT db, metric, hours AS ttl_hours, count(*) FILTER (NOT is_kept) AS n_expired,
    count(*) FILTER (is_kept) AS n_kept, min(ts) FILTER (is_kept) AS oldest_ts
FROM (
    SELECT db, metric, ts, if(ttl_hours > 0, ttl_hours, 24) AS hours,
        ts >= TIMESTAMP '2025-03-10 12:00:00' - to_hours(hours) AS is_kept
    FROM stored_rows
    FULL JOIN store_tables USING (db, metric)
)
GROUP BY db, metric, hours
