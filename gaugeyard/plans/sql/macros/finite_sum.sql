coalesce(sum($argument) FILTER (isfinite($argument)), 0)
