SELECT host, ts, val
FROM stored_rows
WHERE db = 'metrics_checkout' AND metric = 'process.cpu.utilization'
    AND ts >= TIMESTAMP '2025-03-10 00:00:00' AND (val > 0.3 OR isnan(val))
