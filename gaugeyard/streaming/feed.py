"""Stream files from a folder and apply each micro-batch to tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeyard.store.group import LoadId, TableGroup

# Spark sets this on a stream's jobs. The ID is checkpointed, so it is stable across restarts.
QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Feed:
    """A file stream's input path (``source``) and checkpoint location (``checkpoint``).

    Each batch reads up to ``max_files`` files, oldest first. With a trigger ``interval`` such as
    '30 seconds' the stream runs until it is stopped; without one it ends once it has caught up.
    ``after_batch`` is called with the batch ID after each batch commits.
    """

    source: str
    checkpoint: str
    max_files: int = 1000
    interval: str | None = None
    after_batch: Callable[[int], None] | None = None

    def read(
        self, spark: SparkSession, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.max_files
        )
        return reader.format(file_format).load(self.source)

    def start(
        self,
        stream_df: DataFrame,
        tables: TableGroup,
        process_batch: Callable[[DataFrame], object],
        run_maintenance: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Start a query that runs ``process_batch`` in one ``tables`` transaction per batch.

        Spark replays a batch that was written but not yet checkpointed. Each commit records its
        batch ID, so the replay is detected and skipped. ``run_maintenance`` runs after every
        batch, including replayed ones, and makes its own commits.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = tables.spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
            load_id = LoadId(f"stream {query_id or self.checkpoint}", batch_id)
            if not tables.applied(load_id):
                with tables.transaction(load_id):
                    process_batch(batch_df)
            if run_maintenance:
                run_maintenance()
            if self.after_batch:
                self.after_batch(batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
