SELECT db, day_date, count(*) AS n_rows, count(DISTINCT (db, metric, tags)) AS n_series
FROM (SELECT *, ts::DATE AS day_date FROM stored_rows)
GROUP BY ROLLUP (db, day_date)
