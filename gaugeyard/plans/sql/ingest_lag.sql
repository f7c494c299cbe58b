SELECT db, date_trunc('hour', ts) AS hour_start, count(*) AS n_points,
    count(*) - count(us) AS n_untimed,
    count(*) FILTER (us < 0) AS n_early,
    count(*) FILTER (us > 900000000) AS n_late,
    list(us ORDER BY us)[(50 * count(us) + 99) // 100] AS p50_us,
    list(us ORDER BY us)[(99 * count(us) + 99) // 100] AS p99_us,
    max(us) AS max_us
FROM (SELECT *, epoch_us(ts) - epoch_us(point_ts) AS us FROM accepted_points)
GROUP BY db, hour_start
