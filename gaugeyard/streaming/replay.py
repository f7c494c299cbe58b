"""Replay an archived table through a streaming job to rebuild its tables or test recovery."""

import math
import time
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeyard.files import HadoopFileSystem, create_scratch_dir
from gaugeyard.store.group import Segment
from gaugeyard.store.wide import WideStore
from gaugeyard.streaming.feed import Feed


class PlannedStop(Exception):
    """Injected failure that stops a stream after a write but before its commit or checkpoint."""


def create_replay_feed(
    archive_df: DataFrame, *order_by: str, n_batches: int = 3
) -> Feed:
    """Create a feed that replays the archive unchanged and in order, in ``n_batches`` or more.

    Each batch gets about one file per core, or more for a large archive. There are fewer batches
    only if the archive has fewer than ``n_batches`` distinct rows.
    """
    spark = archive_df.sparkSession
    feed_dir = create_scratch_dir(spark, "feed")
    n_files = max(
        n_batches * spark.sparkContext.defaultParallelism,
        archive_df.rdd.getNumPartitions(),
    )
    archive_df.repartitionByRange(n_files, *order_by).write.parquet(
        f"{feed_dir}/sorted"
    )

    fs = HadoopFileSystem(spark, feed_dir)
    now_ms = int(time.time()) * 1000
    file_names = sorted(
        fs.glob(f"{feed_dir}/sorted", "part-*"), key=lambda name: (len(name), name)
    )
    # The file stream source processes files in order of modification time.
    for age_seconds, name in zip(
        range(len(file_names), 0, -1), file_names, strict=True
    ):
        fs.move(f"{feed_dir}/sorted/{name}", f"{feed_dir}/inbox/{name}")
        fs.set_modified(f"{feed_dir}/inbox/{name}", now_ms - 1000 * age_seconds)
    files_per_batch = math.ceil(len(file_names) / n_batches)
    if files_per_batch * (n_batches - 1) >= len(file_names):
        files_per_batch = max(files_per_batch - 1, 1)
    return Feed(
        f"{feed_dir}/inbox", f"{feed_dir}/checkpoint", max_files=files_per_batch
    )


def run_with_restart(
    start_query: Callable[[Feed], StreamingQuery], feed: Feed, fail_after_batch: int = 1
) -> None:
    """Run a stream to completion, injecting one failure and restarting from the checkpoint.

    The failure occurs when batch ``fail_after_batch`` is written but not yet checkpointed, which
    is the worst case for recovery.
    """
    failure_injected = False

    def inject_failure(batch_id: int) -> None:
        nonlocal failure_injected
        if batch_id == fail_after_batch:
            failure_injected = True
            raise PlannedStop(f"after batch {batch_id}")

    try:
        start_query(replace(feed, after_batch=inject_failure)).awaitTermination()
    except StreamingQueryException:
        if not failure_injected:
            raise
    start_query(feed).awaitTermination()


def run_with_stop_in_rewrite(
    spark: SparkSession,
    location: str,
    start_query: Callable[[WideStore], StreamingQuery],
) -> WideStore:
    """Like ``run_with_restart``, but fail between the first rewrite's file write and its commit."""

    class FailingStore(WideStore):
        stopped = False

        def drop(self, segments: Iterable[Segment]) -> None:
            self.stopped = True
            raise PlannedStop("in a rewrite")

    failing_store = FailingStore(spark, location)
    try:
        start_query(failing_store).awaitTermination()
    except StreamingQueryException:
        if not failing_store.stopped:
            raise
    store = WideStore(spark, location)
    start_query(store).awaitTermination()
    return store
