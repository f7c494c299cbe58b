SELECT request_id, resource_pos, metric_pos, $full_label(field_pairs) AS metadata FROM sent_metrics
