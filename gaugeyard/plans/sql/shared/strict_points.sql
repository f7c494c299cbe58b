SELECT *,
    CASE
        WHEN count(fault) OVER earlier_in_entry > 0 THEN 'abandoned'
        ELSE coalesce(fault, 'stored')
    END AS outcome
FROM (
    SELECT *,
        CASE
            WHEN reason IS NOT NULL THEN 'clash'
            WHEN NOT list_has_all(first_tag_keys, tag_keys) THEN 'late_tag'
        END AS fault
    FROM offered_points
    LEFT JOIN first_points USING (db, metric)
)
WINDOW earlier_in_entry AS (
    PARTITION BY request_id, resource_pos ORDER BY arrival
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
