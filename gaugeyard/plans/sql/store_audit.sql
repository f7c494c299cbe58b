WITH both_sides AS (
    SELECT db, metric, ts, val, tags, fields, false AS is_stored FROM accepted_points
    UNION ALL
    SELECT db, metric, ts, coalesce(as_double, "sum", 0),
        $label(tag_pairs), $label(field_pairs), true
    FROM strict_points
    WHERE outcome = 'stored'
), tallies AS (
    SELECT db, metric, ts, tags, count(*) FILTER (NOT is_stored) AS wanted,
        count(*) FILTER (is_stored) AS held
    FROM both_sides
    GROUP BY db, metric, ts, val, tags, fields
)
SELECT db, metric, date_trunc('hour', ts) AS hour_start, sum(wanted)::BIGINT AS n_expected,
    sum(held)::BIGINT AS n_stored, sum(greatest(wanted - held, 0))::BIGINT AS n_missing,
    sum(greatest(held - wanted, 0))::BIGINT AS n_surplus,
    count(DISTINCT tags) FILTER (held <> wanted) AS n_series_hit
FROM tallies
GROUP BY db, metric, hour_start
