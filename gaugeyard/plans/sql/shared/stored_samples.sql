SELECT db, metric, tags, ts, max(val) AS val
FROM stored_rows
WHERE isfinite(val)
GROUP BY db, metric, tags, ts
