WITH kept AS (
    SELECT db, metric, date_trunc('hour', point_ts) AS hour_start, explicit_bounds AS edges,
        bucket_counts
    FROM accepted_points
    WHERE kind = 'histogram' AND aggregation_temporality = 1 AND point_ts IS NOT NULL
        AND len(edges) > 0 AND edges = list_sort(list_distinct(edges))
        AND isfinite(edges[1]) AND isfinite(edges[-1])
        AND len(bucket_counts) = len(edges) + 1 AND list_min(bucket_counts) >= 0
    QUALIFY arrival = max(arrival) OVER (PARTITION BY db, metric, tags, point_ts)
), buckets AS (
    SELECT db, metric, hour_start, edges, i, sum(own) AS n,
        sum(sum(own)) OVER (PARTITION BY db, metric, hour_start, edges ORDER BY i) AS so_far,
        sum(sum(own)) OVER (PARTITION BY db, metric, hour_start, edges) AS total,
        if(i = 1, least(0, edges[1]), edges[i - 1]) AS low
    FROM (
        SELECT *, unnest(bucket_counts) AS own, generate_subscripts(bucket_counts, 1) AS i FROM kept
    )
    GROUP BY db, metric, hour_start, edges, i
), reached AS (
    SELECT *, low + (coalesce(edges[i], low) - low) * (pct * total / 100 - (so_far - n)) / n AS val
    FROM (SELECT *, unnest([50, 95, 99]) AS pct FROM buckets)
    WHERE total > 0 AND 100 * so_far >= pct * total
)
SELECT db, metric, hour_start,
    array_to_string(list_transform(edges, lambda edge: $double_text(edge)), ',') AS bounds,
    total::BIGINT AS n_observations,
    arg_min(val, i) FILTER (pct = 50) AS p50,
    arg_min(val, i) FILTER (pct = 95) AS p95,
    arg_min(val, i) FILTER (pct = 99) AS p99
FROM reached
GROUP BY db, metric, hour_start, edges, total
