SELECT db, metric, ts, val, tags, fields FROM accepted_points
