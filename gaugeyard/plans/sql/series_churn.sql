SELECT db, hour_start, count(*) AS n_active,
    count(*) FILTER (hour_before IS NULL) AS n_new,
    count(*) FILTER (hour_before < hour_start - INTERVAL 1 HOUR) AS n_resumed,
    count(*) FILTER (hour_after IS NULL) AS n_last
FROM (
    SELECT *, lag(hour_start) OVER by_hour AS hour_before,
        lead(hour_start) OVER by_hour AS hour_after
    FROM (SELECT DISTINCT db, metric, tags, date_trunc('hour', ts) AS hour_start FROM stored_rows)
    WINDOW by_hour AS (PARTITION BY db, metric, tags ORDER BY hour_start)
)
GROUP BY db, hour_start
