WITH given AS (
    SELECT db, metric AS table_name, ts, if(ttl_hours > 0, ttl_hours, 24) AS hours,
        ts IS NOT NULL AS is_held
    FROM stored_rows
    FULL JOIN store_tables USING (db, metric)
    UNION ALL
    SELECT NULL, target_table, ts, 12, coalesce(ts >= TIMESTAMP '2025-03-10 00:00:00', true)
    FROM exported_spans
    WHERE key_scope = 'name'
), judged AS (
    SELECT *, coalesce(ts < read_at - to_hours(hours), false) AS is_expired
    FROM (
        SELECT *, TIMESTAMP '2025-03-10 12:00:00' + to_hours(unnest([0, 6, 24])) AS read_at
        FROM given
    )
)
SELECT read_at, db, table_name, count(*) FILTER (is_held AND NOT is_expired) AS n_shown,
    min(ts) FILTER (NOT is_expired) AS oldest_ts,
    count(*) FILTER (is_held AND is_expired) AS n_hidden
FROM judged
GROUP BY read_at, db, table_name
