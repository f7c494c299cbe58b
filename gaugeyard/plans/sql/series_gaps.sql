SELECT *,
    epoch_us(coalesce(gap_end, TIMESTAMP '2025-03-10 12:00:00')) - epoch_us(gap_start) AS gap_us
FROM (
    SELECT db, metric, tags, ts AS gap_start,
        lead(ts) OVER (PARTITION BY db, metric, tags ORDER BY ts) AS gap_end
    FROM stored_rows
)
WHERE gap_us > 2400000000
