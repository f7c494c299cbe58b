SELECT service, db, count(*) AS n_points FROM offered_points GROUP BY service, db
