"""Spark session setup and default configuration for the jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default codegen cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Telemetry shuffles are small, so with the default minimum one task would write all files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.ui.enabled": "false",
}

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def build_session(cores: int | None = None, **settings: str) -> SparkSession:
    """Get or create a session on the configured cluster, or in local mode if ``cores`` is given.

    None of these settings is required; the jobs produce the same results in any session.
    """
    builder = SparkSession.builder.appName("gaugeyard")
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=SETTINGS | settings).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
