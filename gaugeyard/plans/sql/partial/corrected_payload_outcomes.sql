-- Expects metric_requests to hold the good payloads, decoded, and for each other payload its last
-- good correction, with that correction's id as its sender.
SELECT payload_id,
    CASE WHEN r.request_id IS NULL THEN 'dead' WHEN r.sender IS NULL THEN 'ok' ELSE 'recovered' END
        AS status,
    r.sender::BIGINT AS correction_id, count(p.db) - count(reason) AS n_stored,
    count(reason) AS n_rejected, $finite_sum(CASE WHEN reason IS NULL THEN val END) AS sum_val,
    max(p.ts) FILTER (reason IS NULL) AS ts
FROM metric_payloads
LEFT JOIN metric_requests r ON r.request_id = payload_id
LEFT JOIN offered_points p ON p.request_id = payload_id
GROUP BY payload_id, status, correction_id
