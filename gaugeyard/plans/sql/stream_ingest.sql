SELECT db, metric, if(s.outcome = 'clash', reason, s.outcome) AS outcome, count(*) AS n_points
FROM strict_points s
GROUP BY 1, 2, 3
