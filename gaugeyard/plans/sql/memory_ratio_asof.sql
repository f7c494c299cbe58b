SELECT u.db, u.tags, u.ts, u.val AS usage_val,
    CASE WHEN l.ts >= u.ts - INTERVAL 2 HOUR THEN l.ts END AS limit_ts,
    CASE WHEN l.ts >= u.ts - INTERVAL 2 HOUR THEN l.val END AS limit_val,
    CASE WHEN limit_val > 0 THEN u.val / limit_val END AS usage_ratio
FROM (SELECT * FROM stored_samples WHERE metric = 'process.memory.usage') u
ASOF LEFT JOIN (SELECT * FROM stored_samples WHERE metric = 'process.memory.limit') l
    ON u.db = l.db AND u.tags = l.tags AND u.ts >= l.ts
