SELECT * FROM judged_points WHERE NOT shadowed AND service IS NOT NULL
