SELECT attr_key, value_text,
    string_agg(DISTINCT value_type, ',' ORDER BY value_type) AS value_types, count(*) AS n_uses
FROM sent_attributes
GROUP BY attr_key, value_text
HAVING count(DISTINCT value_type) > 1
