SELECT coalesce(name, '') AS route_key, count(*) AS n_rows FROM trace_spans GROUP BY route_key
