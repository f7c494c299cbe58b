SELECT service, span_name, date_trunc('hour', ts) AS hour_start, count(*) AS n_spans,
    count(*) FILTER (is_error) AS n_errors, count(duration_us) AS n_timed,
    avg(duration_us) AS avg_us,
    list(duration_us ORDER BY duration_us)[(95 * count(duration_us) + 99) // 100] AS p95_us
FROM distinct_spans
WHERE ts IS NOT NULL
GROUP BY service, span_name, hour_start
