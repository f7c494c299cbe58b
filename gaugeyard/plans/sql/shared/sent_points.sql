SELECT * EXCLUDE (m), $last_wins(sent_pairs) AS point_pairs
FROM (
    SELECT *, (place - 1)::INTEGER AS point_pos,
        $text_pairs(attributes) AS sent_pairs,
        coalesce(as_double, as_int::DOUBLE, "sum", 0) AS val,
        CASE WHEN time_unix_nano > 0 THEN make_timestamp(time_unix_nano // 1000) END AS point_ts
    FROM (
        SELECT s.*, place, unnest(p)
        FROM sent_metrics s, unnest(m.gauge.data_points) WITH ORDINALITY AS u (p, place)
        WHERE kind = 'gauge'
        UNION ALL BY NAME
        SELECT s.*, place, unnest(p), m.sum.aggregation_temporality, m.sum.is_monotonic
        FROM sent_metrics s, unnest(m.sum.data_points) WITH ORDINALITY AS u (p, place)
        WHERE kind = 'sum'
        UNION ALL BY NAME
        SELECT s.*, place, unnest(p), m.histogram.aggregation_temporality
        FROM sent_metrics s, unnest(m.histogram.data_points) WITH ORDINALITY AS u (p, place)
        WHERE kind = 'histogram'
        UNION ALL BY NAME
        SELECT s.*, place, unnest(p)
        FROM sent_metrics s, unnest(m.summary.data_points) WITH ORDINALITY AS u (p, place)
        WHERE kind = 'summary'
        UNION ALL BY NAME
        SELECT s.*, place, unnest(p), m.exponential_histogram.aggregation_temporality
        FROM sent_metrics s,
            unnest(m.exponential_histogram.data_points) WITH ORDINALITY AS u (p, place)
        WHERE kind = 'exponential_histogram'
    )
)
