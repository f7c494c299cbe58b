SELECT request_id, first(request_id) OVER copies AS original_id,
    row_number() OVER copies - 1 AS copy_no,
    epoch_us(received_at) - epoch_us(first(received_at) OVER copies) AS delay_us
FROM metric_requests
WHERE len(resource_metrics) > 0
WINDOW copies AS (PARTITION BY resource_metrics ORDER BY request_id)
QUALIFY copy_no > 0
