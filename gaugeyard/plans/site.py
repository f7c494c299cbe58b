"""Default metric names and reference timestamps for the built-in jobs."""

from gaugeyard.functions.times import utc

# Snapshot time of the stored points, and the start of that day.
NOW = utc("2025-03-10 12:00")
TODAY = utc("2025-03-10 00:00")

CPU = "process.cpu.utilization"
MEMORY_USAGE = "process.memory.usage"
MEMORY_LIMIT = "process.memory.limit"
HTTP_REQUESTS = "http.server.requests"
SIGNAL_STRENGTH = "link.signal.strength"
QUEUE_DEPTH = "gateway.queue.depth"
GATEWAY_DB = "metrics_edge-gateway"

ALERT_THRESHOLDS = {CPU: 0.9, QUEUE_DEPTH: 700.0}
