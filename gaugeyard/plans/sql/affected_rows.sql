SELECT db, metric, n_points AS n_rows FROM first_points
