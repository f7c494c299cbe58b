SELECT lookup_id, sid, coalesce(n, 0) AS n_rows, $utc(ts) AS last_ts, value AS last_value,
    flag AS last_flag
FROM reading_lookups
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY sid) AS n
    FROM sensor_readings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sid ORDER BY ts DESC, value DESC NULLS LAST, flag DESC NULLS LAST
    )
) USING (sid)
