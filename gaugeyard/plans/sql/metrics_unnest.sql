SELECT request_id, resource_pos, metric_pos, metric, kind, unit, shadowed FROM sent_metrics
