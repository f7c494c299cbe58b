SELECT db, ts, val,
    coalesce(cells['host.name'], '') AS host_name,
    coalesce(cells['zone'], '') AS zone,
    coalesce(cells['http.route'], '') AS http_route,
    coalesce(cells['http.status_code'], '') AS http_status_code,
    coalesce(cells['release.ring'], '') AS release_ring,
    coalesce(cells['schema.rev'], '') AS schema_rev
FROM (SELECT *, map_concat(map_from_entries(tag_pairs), map_from_entries(field_pairs)) AS cells
    FROM accepted_points)
WHERE metric = 'http.server.requests'
