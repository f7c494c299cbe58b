SELECT attr_level, attr_key, value_type, value_text, count(*) AS n_uses
FROM sent_attributes
GROUP BY attr_level, attr_key, value_type, value_text
