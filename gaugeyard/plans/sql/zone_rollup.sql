SELECT ['zone_db', 'zone', 'db', 'all'][grouping(zone, db) + 1] AS grain, zone, db,
    count(*) AS n_values, count(DISTINCT nullif(host, '')) AS n_hosts,
    avg(val) AS avg_val, max(val) AS max_val
FROM (SELECT *, coalesce(tag_map['zone'], '') AS zone FROM stored_rows)
WHERE metric = 'process.cpu.utilization' AND isfinite(val)
GROUP BY CUBE (zone, db)
HAVING count(*) > 0
