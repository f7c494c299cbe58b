WITH counts AS (
    SELECT db, tags, ts, max(val) AS val, bool_or(tag_map['http.status_code'] LIKE '5%') AS is_error
    FROM stored_rows
    WHERE metric = 'http.server.requests' AND isfinite(val) AND val >= 0
    GROUP BY db, tags, ts
), hourly AS (
    SELECT db, date_trunc('hour', ts) AS hour_start, sum(if(rise < 0, val, rise)) AS total_increase,
        coalesce(sum(if(rise < 0, val, rise)) FILTER (is_error), 0) AS error_increase
    FROM (SELECT *, val - lag(val) OVER (PARTITION BY db, tags ORDER BY ts) AS rise FROM counts)
    WHERE rise IS NOT NULL
    GROUP BY db, hour_start
)
SELECT *, error_increase / nullif(total_increase, 0) AS error_ratio,
    sum(error_increase) OVER recent / nullif(sum(total_increase) OVER recent, 0) / 0.001 AS burn_6h
FROM hourly
WINDOW recent AS (PARTITION BY db ORDER BY hour_start RANGE INTERVAL 5 HOUR PRECEDING)
