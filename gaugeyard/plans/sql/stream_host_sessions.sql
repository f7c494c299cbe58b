SELECT db, host, min(point_ts) AS first_ts, max(point_ts) AS last_ts, count(*) AS n_points
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY db, host ORDER BY point_ts) AS session_no
    FROM (
        SELECT db, host, point_ts,
            point_ts >= lag(point_ts) OVER in_time + INTERVAL 40 MINUTE AS opens
        FROM accepted_points
        WHERE point_ts IS NOT NULL
        WINDOW in_time AS (PARTITION BY db, host ORDER BY point_ts)
    )
)
GROUP BY db, host, session_no
