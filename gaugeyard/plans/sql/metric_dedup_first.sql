SELECT request_id, resource_pos, min(metric_pos) AS metric_pos, metric
FROM sent_metrics
GROUP BY request_id, resource_pos, metric
