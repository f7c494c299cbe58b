SELECT metric, day_date, (row_number() OVER by_weight)::INTEGER AS rank_no,
    db, tags, p95, n_values
FROM (
    SELECT db, metric, tags, ts::DATE AS day_date, count(*) AS n_values,
        list(val ORDER BY val)[(95 * count(*) + 99) // 100] AS p95
    FROM stored_rows
    WHERE isfinite(val)
    GROUP BY db, metric, tags, day_date
)
WINDOW by_weight AS (PARTITION BY metric, day_date ORDER BY p95 DESC, db, tags)
QUALIFY rank_no <= 5
