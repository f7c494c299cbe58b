WITH held AS (
    SELECT sid, value, t AS since,
        least(lead(t) OVER (PARTITION BY sid ORDER BY t), t + INTERVAL 15 MINUTE) AS till
    FROM (
        SELECT sid, $utc(ts) AS t, max(value)::DOUBLE AS value
        FROM sensor_readings
        WHERE sid IS NOT NULL AND isfinite(value)
        GROUP BY sid, t
    )
), pieces AS (
    SELECT sid, value, hour_start,
        epoch_us(least(till, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(since, hour_start)) AS us
    FROM (
        SELECT *, unnest(range(date_trunc('hour', since), till, INTERVAL 1 HOUR)) AS hour_start
        FROM held
    )
)
SELECT sid, hour_start, sum(us)::BIGINT AS covered_us, sum(us * value) / sum(us) AS avg_value
FROM pieces
GROUP BY sid, hour_start
