"""Load telemetry into wide time-series tables and run reports on them with PySpark."""
