"""Compact the small files produced by continuous appends."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, pmod, size, xxhash64

from gaugeyard.functions.numbers import finite_or_null
from gaugeyard.operators.bounded import (
    collect_metadata,
    batch_by_metadata_rows,
    create_lookup_df,
)
from gaugeyard.operators.routing import TABLE_KEYS
from gaugeyard.operators.series import count_aggregate, aggregate_by_series
from gaugeyard.store.group import Segment
from gaugeyard.store.wide import (
    FOLDER_COLUMNS,
    LEAF_PARTITION_COLUMNS,
    WIDE,
    WideStore,
    group_by_width,
    get_segment_folders,
)

TARGET_FILE_BYTES = 128 * 2**20
# Maximum number of small files per hash partition for a day that is still receiving writes.
MAX_OPEN_DAY_FILES = 3
# Rows take dozens of times more space in a sort than on disk, so tasks are also sized by row count.
ROWS_PER_TASK = 250_000

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"
_LEAF_COLUMNS = "database string, table string, day date, bucket int"


class BucketFolder(NamedTuple):
    """File statistics for one hash partition of a segment."""

    segment: Segment
    bucket: int
    n_files: int
    n_bytes: int


def compact(
    store: WideStore, before: date, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact fragmented days earlier than ``before`` and return the number of segments replaced.

    A daily partition is rewritten if it has been written to since it was last checked and one of
    its hash partitions has more files than its size requires. The new files replace the old ones
    in a single commit, and the operation is idempotent.
    """

    def select_fragmented(day_folders: list[BucketFolder]) -> list[BucketFolder]:
        return (
            day_folders
            if _target_file_counts(day_folders, target_bytes)
            != _sum_by_bucket(day_folders, "n_files")
            else []
        )

    watermarks = store.properties.get("tidy_before", {})
    changed_days = [
        segments
        for segments in _group_by_day(
            s for s in store.segments(WIDE) if s.day() < before
        )
        if any(s.values["day"] >= watermarks.get(s.write_path, "") for s in segments)
    ]
    n_replaced = _compact_segments(store, changed_days, select_fragmented, target_bytes)
    if changed_days:
        with store.transaction():
            store.properties["tidy_before"] = {
                segment.write_path: max(
                    str(before), watermarks.get(segment.write_path, "")
                )
                for segment in store.segments(WIDE)
            }
    return n_replaced


def compact_open_days(
    store: WideStore, since: date, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact small files for days from ``since`` onward and return the number of segments replaced.

    Segments whose files average at least half the target size are skipped, as is an already
    compacted segment larger than all other small segments combined. This keeps the cost of a call
    from growing with the size of the day.
    """

    def select_small_segments(day_folders: list[BucketFolder]) -> list[BucketFolder]:
        n_bytes, n_files = Counter(), Counter()
        for folder in day_folders:
            n_bytes[folder.segment] += folder.n_bytes
            n_files[folder.segment] += folder.n_files
        small_folders = [
            f
            for f in day_folders
            if 2 * n_bytes[f.segment] < n_files[f.segment] * target_bytes
        ]
        excess_files = _sum_by_bucket(small_folders, "n_files") - _target_file_counts(
            small_folders, target_bytes
        )
        if max(excess_files.values(), default=0) < MAX_OPEN_DAY_FILES:
            return []
        largest = max((folder.segment for folder in small_folders), key=n_bytes.get)
        other_folders = [
            folder for folder in small_folders if folder.segment != largest
        ]
        is_compacted = n_files[largest] == len(small_folders) - len(other_folders)
        return (
            other_folders
            if is_compacted and n_bytes[largest] > sum(f.n_bytes for f in other_folders)
            else small_folders
        )

    open_days = _group_by_day(
        segment for segment in store.segments(WIDE) if segment.day() >= since
    )
    return _compact_segments(store, open_days, select_small_segments, target_bytes)


def count_files(store: WideStore) -> DataFrame:
    """Return ``n_files`` per table and day, using only the file listing."""
    counts_df = (
        _list_files(store, None)
        .groupBy(*FOLDER_COLUMNS, "day")
        .agg(count("*").alias("n_files"))
    )
    return counts_df.join(store.lookup(), FOLDER_COLUMNS).select(
        *TABLE_KEYS, "day", "n_files"
    )


def summarize_daily_contents(store: WideStore) -> DataFrame:
    """Return the totals compaction must preserve, plus ``n_files``, per table and ``day_date``."""
    series_df = aggregate_by_series(
        store.points(),
        col("day"),
        n=count_aggregate(),
        total=(F.sum, finite_or_null("val")),
    )
    return (
        series_df.groupBy(*TABLE_KEYS, "day")
        .agg(
            F.sum("n").alias("n_rows"),
            count("*").alias("n_series"),
            coalesce(F.sum("total"), lit(0.0)).alias("sum_val"),
        )
        .join(count_files(store), [*TABLE_KEYS, "day"])
        .withColumnRenamed("day", "day_date")
    )


def _list_files(store: WideStore, segments: Sequence[Segment] | None) -> DataFrame:
    schema = f"{_FILE_COLUMNS}, write string, {_LEAF_COLUMNS}"
    return store.scan(WIDE, schema, segments, file_format="binaryFile")


def _group_by_day(segments: Iterable[Segment]) -> list[list[Segment]]:
    segments_by_day = defaultdict(list)
    for segment in segments:
        segments_by_day[segment.partition_path].append(segment)
    return list(segments_by_day.values())


def _sum_by_bucket(folders: list[BucketFolder], field_name: str) -> Counter:
    totals = Counter()
    for folder in folders:
        totals[folder.bucket] += getattr(folder, field_name)
    return totals


def _target_file_counts(folders: list[BucketFolder], target_bytes: int) -> Counter:
    bucket_sizes = _sum_by_bucket(folders, "n_bytes").items()
    target_counts = Counter(
        {bucket: math.ceil(n_bytes / target_bytes) for bucket, n_bytes in bucket_sizes}
    )
    return target_counts & _sum_by_bucket(folders, "n_files")


def _compact_segments(
    store: WideStore,
    days: list[list[Segment]],
    select_folders: Callable[[list[BucketFolder]], list[BucketFolder]],
    target_bytes: int,
) -> int:
    """Compact the segments ``select_folders`` picks from each daily partition, in bounded batches."""
    bucket_counts = {table.folders: table.partitions for table in store.tables.values()}
    n_replaced = 0
    for segments in batch_by_metadata_rows(
        (day, len(day) * bucket_counts[get_segment_folders(day[0])]) for day in days
    ):
        segments_by_values = {
            tuple(segment.values.values()): segment for segment in segments
        }
        segment_cols = (
            col(name).cast("string") for name in ("write", *WIDE.partition_by)
        )
        files_df = _list_files(store, segments)
        folders_by_day = defaultdict(list)
        sizes_df = files_df.groupBy(*segment_cols, "bucket").agg(
            count("*"), F.sum("length")
        )
        for *values, bucket, n_files, n_bytes in collect_metadata(
            sizes_df, "folders of one day"
        ):
            segment = segments_by_values[tuple(values)]
            folders_by_day[segment.partition_path].append(
                BucketFolder(segment, bucket, n_files, n_bytes)
            )
        if selected_days := list(
            filter(None, map(select_folders, folders_by_day.values()))
        ):
            n_replaced += _rewrite_segments(store, selected_days, target_bytes)
    return n_replaced


def _rewrite_segments(
    store: WideStore, days: list[list[BucketFolder]], target_bytes: int
) -> int:
    """Replace the segments in ``days`` with compacted segments in a single commit."""
    folders = [folder for day in days for folder in day]
    segments = sorted({folder.segment for folder in folders})
    parallelism = store.spark.sparkContext.defaultParallelism
    n_full_files = sum(folder.n_bytes for folder in folders) // target_bytes
    # Salting by file path and row index distributes even duplicate rows and is stable across retries.
    salt = xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    task_id = get("tasks", pmod("place", size("tasks")).cast("int"))
    with store.transaction():
        for width, tables in group_by_width(store.tables.values()).items():
            if group_segments := set(store.segments_of(tables, segments)):
                df = store.scan_wide(width, sorted(group_segments))
                counts = collect_metadata(
                    df.groupBy(*LEAF_PARTITION_COLUMNS).count(), "hash partitions"
                )
                leaf_row_counts = Counter({tuple(leaf): n for *leaf, n in counts})
                n_rows = leaf_row_counts.total()
                n_target_tasks = max(n_full_files, parallelism, n_rows // ROWS_PER_TASK)
                group_days = [day for day in days if day[0].segment in group_segments]
                plan = list(
                    _plan_tasks(
                        group_days, leaf_row_counts, target_bytes, n_target_tasks
                    )
                )
                n_tasks = 1 + max(max(task_ids) for *_, task_ids in plan)
                tasks_df = create_lookup_df(
                    store.spark, plan, f"{_LEAF_COLUMNS}, tasks array<int>"
                )
                assigned_df = (
                    df.select("*", salt)
                    .join(tasks_df, LEAF_PARTITION_COLUMNS)
                    .withColumn("task", task_id)
                )
                repartitioned_df = assigned_df.drop(
                    "write", "place", "tasks"
                ).repartitionById(n_tasks, "task")
                store.write_wide(repartitioned_df.drop("task"), n_rows)
        store.drop(segments)
    return len(segments)


def _plan_tasks(
    days: list[list[BucketFolder]],
    leaf_row_counts: Counter,
    target_bytes: int,
    n_target_tasks: int,
) -> Iterator[tuple]:
    """Yield each hash partition with one task ID per output file.

    A task sorts all its rows at once, so it is assigned another file only if it stays within
    ``ROWS_PER_TASK`` and an even share of the total bytes. A larger file gets a dedicated task.
    """
    bytes_per_task = (
        sum(folder.n_bytes for day in days for folder in day) / n_target_tasks
    )
    task_id, task_rows, task_bytes = 0, 0, 0
    for day in days:
        segment = day[0].segment
        bucket_sizes = _sum_by_bucket(day, "n_bytes")
        for bucket, n_output_files in _target_file_counts(day, target_bytes).items():
            leaf = (*get_segment_folders(segment), segment.day(), bucket)
            task_ids = []
            file_rows = leaf_row_counts[leaf] / n_output_files
            file_bytes = bucket_sizes[bucket] / n_output_files
            for _ in range(n_output_files):
                fits_in_task = (
                    task_rows + file_rows <= ROWS_PER_TASK
                    and task_bytes + file_bytes <= bytes_per_task
                )
                # Two files of the same partition would be written as one if they shared a task.
                if task_ids or (task_bytes and not fits_in_task):
                    task_id, task_rows, task_bytes = task_id + 1, 0, 0
                task_rows = task_rows + file_rows
                task_bytes = task_bytes + file_bytes
                task_ids.append(task_id)
            yield *leaf, task_ids
