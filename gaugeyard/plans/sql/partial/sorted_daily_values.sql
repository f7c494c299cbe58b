SELECT db, metric, ts::DATE AS day_date, list(val ORDER BY val) AS ascending
FROM stored_rows
WHERE isfinite(val)
GROUP BY db, metric, day_date
