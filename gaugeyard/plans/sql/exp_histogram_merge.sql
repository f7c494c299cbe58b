WITH kept AS (
    SELECT db, metric, date_trunc('hour', point_ts) AS hour_start, coalesce(scale, 0) AS own_scale,
        zero_count, positive, negative
    FROM accepted_points
    WHERE kind = 'exponential_histogram' AND aggregation_temporality = 1 AND point_ts IS NOT NULL
        AND own_scale BETWEEN -10 AND 20
    QUALIFY arrival = max(arrival) OVER (PARTITION BY db, metric, tags, point_ts)
), sides AS (
    SELECT *, unnest(['positive', 'negative', 'zero']) AS side,
        unnest([positive.offset, negative.offset, 0]) AS first_index,
        unnest([positive.bucket_counts, negative.bucket_counts, [zero_count]]) AS counts
    FROM (
        SELECT *, min(own_scale) OVER (PARTITION BY db, metric, hour_start) AS merged_scale
        FROM kept
    )
)
SELECT db, metric, hour_start, side,
    floor((coalesce(first_index, 0) + j - 1) / 2 ** (own_scale - merged_scale))::BIGINT
        AS bucket_index,
    merged_scale, sum(n)::BIGINT AS n_observations
FROM (SELECT *, unnest(counts) AS n, generate_subscripts(counts, 1) AS j FROM sides)
WHERE n >= 1
GROUP BY db, metric, hour_start, side, bucket_index, merged_scale
