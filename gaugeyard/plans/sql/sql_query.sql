SELECT coalesce(cells['http.route'], '') AS route,
    coalesce(cells['http.status_code'], '') AS status_code, count(*) AS n_rows,
    count(DISTINCT coalesce(cells['host.name'], '')) AS n_hosts, max(ts) AS last_ts
FROM (SELECT *, map_from_entries(tag_pairs || field_pairs) AS cells FROM stored_rows)
WHERE db = 'metrics_auth' AND metric = 'http.server.requests'
GROUP BY route, status_code
