SELECT target_table, ts, $label(tag_pairs) AS tags, $label(field_pairs) AS fields
FROM exported_spans
WHERE key_scope = 'name'
