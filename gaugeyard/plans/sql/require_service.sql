SELECT request_id, resource_pos, service FROM sent_entries WHERE service IS NOT NULL
