-- Expects metric_requests to hold the good payloads, decoded.
SELECT payload_id, if(r.request_id IS NULL, 'bad', 'ok') AS status,
    count(p.db) - count(reason) AS n_stored, count(reason) AS n_rejected,
    count(DISTINCT (db, metric)) FILTER (db IS NOT NULL AND reason IS NULL) AS n_tables,
    $finite_sum(CASE WHEN reason IS NULL THEN val END) AS sum_val
FROM metric_payloads
LEFT JOIN metric_requests r ON r.request_id = payload_id
LEFT JOIN offered_points p ON p.request_id = payload_id
GROUP BY payload_id, status
