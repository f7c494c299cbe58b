-- Expects metric_requests to hold the good payloads, decoded.
SELECT date_trunc('hour', ts) AS hour_start, count(*) - count(db) AS n_bad, count(db) AS n_rows,
    count(DISTINCT (db, metric)) FILTER (db IS NOT NULL) AS n_tables, $finite_sum(val) AS sum_val
FROM (
    SELECT ts, db, metric, val FROM accepted_points
    UNION ALL BY NAME
    SELECT $utc(received_at) AS ts FROM metric_payloads
    WHERE payload_id NOT IN (SELECT request_id FROM metric_requests)
)
GROUP BY hour_start
