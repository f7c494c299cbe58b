SELECT request_id, resource_pos, $full_label(resource_pairs) AS resource_attrs FROM sent_entries
