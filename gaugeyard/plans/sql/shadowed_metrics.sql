WITH sized AS (
    SELECT request_id, resource_pos, metric_pos, s.service, s.metric, s.scope_name, s.shadowed,
        count(p.point_pos) AS n
    FROM sent_metrics s
    LEFT JOIN sent_points p USING (request_id, resource_pos, metric_pos)
    GROUP BY ALL
)
SELECT service, metric, kept.scope_name AS kept_scope, lost.scope_name AS lost_scope,
    count(*) AS n_metrics, sum(lost.n)::BIGINT AS n_points,
    count(*) FILTER (lost.n > 0 AND kept.n = 0) AS n_total_losses
FROM sized lost
JOIN sized kept USING (request_id, resource_pos, service, metric)
WHERE lost.shadowed AND NOT kept.shadowed
GROUP BY service, metric, kept_scope, lost_scope
