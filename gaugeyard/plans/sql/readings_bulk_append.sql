SELECT load_no, sid, flag, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    (sum(count(*)) OVER (PARTITION BY load_no))::BIGINT AS affected_rows
FROM (
    SELECT sid, flag, value, $utc(ts) AS ts,
        if($utc(ts) < TIMESTAMP '2025-03-11 00:00:00', 1, 2) AS load_no
    FROM sensor_readings
)
GROUP BY load_no, sid, flag
