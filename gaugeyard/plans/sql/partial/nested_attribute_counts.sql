-- Expects metric_requests to hold the good payloads, decoded.
SELECT attr_key, value_text, count(*) AS n_uses
FROM sent_attributes
WHERE value_type IN ('array', 'kvlist')
GROUP BY attr_key, value_text
