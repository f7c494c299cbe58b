SELECT *, coalesce(start_time_unix_nano, 0) AS started
FROM accepted_points
WHERE kind = 'sum' AND point_ts IS NOT NULL AND isfinite(val)
    AND (as_double IS NOT NULL OR as_int IS NOT NULL)
