"""Expire the rows that are older than their table's retention period."""

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from gaugeyard.operators.bounded import (
    collect_metadata,
    batch_by_metadata_rows,
    create_local_df,
)
from gaugeyard.operators.routing import TABLE_KEYS
from gaugeyard.store.catalog import TableOptions
from gaugeyard.store.group import Segment
from gaugeyard.store.wide import (
    FOLDER_COLUMNS,
    WIDE,
    RowCounts,
    WideStore,
    group_by_width,
    get_segment_folders,
    is_expired,
)

_SEGMENT_COLUMNS = ["write", *WIDE.partition_by]


def expire(store: WideStore, now: datetime) -> RowCounts:
    """Delete rows with ``ts`` before ``now`` minus the table's TTL, and return counts per table.

    Segments that start after the cutoff are skipped, fully expired segments are dropped, and only
    partially expired segments are rewritten. Tables that become empty keep their definition.
    Very large stores are processed in multiple commits.
    """
    cutoffs = store.cutoffs(now)
    expired_counts = Counter()
    candidates = [
        segment
        for segment in store.segments(WIDE)
        if store.none_older_than(segment) < cutoffs[get_segment_folders(segment)]
    ]
    for segments in batch_by_metadata_rows(([segment], 1) for segment in candidates):
        expired_counts += _expire_segments(store, segments, now)
    return dict(expired_counts)


def insert_unexpired(
    store: WideStore, points_df: DataFrame, options: TableOptions, now: datetime
) -> RowCounts:
    """Insert points like ``store.insert``, but count expired points instead of writing them.

    Expired points still trigger table creation and schema evolution.
    """
    with store.transaction():
        input_counts = store.evolve(points_df, options)
        unexpired_df = points_df.join(store.lookup(), TABLE_KEYS).where(
            ~is_expired(now, col("ttl_hours"))
        )
        written_counts = store.insert(unexpired_df.select(*points_df.columns), options)
        for name, n_points in input_counts.items():
            store.tables[name].rows_expired += n_points - written_counts.get(name, 0)
    return written_counts


def retention_report(store: WideStore) -> DataFrame:
    """Return each table's TTL, cumulative expired row count, and remaining row count and age."""
    tables_df = create_local_df(
        store.spark,
        (
            (*table.name, table.ttl_hours, table.rows_expired)
            for table in store.tables.values()
        ),
        "db string, metric string, ttl_hours int, n_expired bigint",
    )
    return tables_df.join(
        store.table_sizes().withColumnRenamed("n_rows", "n_kept"), TABLE_KEYS
    )


def _expire_segments(
    store: WideStore, segments: list[Segment], now: datetime
) -> Counter:
    names_by_folders = {table.folders: name for name, table in store.tables.items()}
    segments_by_values = {
        tuple(segment.values.values()): segment for segment in segments
    }
    expired_count_col = count_if(is_expired(now, col("ttl_hours"))).alias("n_expired")
    counts_df = (
        store.scan_wide(0, segments)
        .join(store.lookup(), FOLDER_COLUMNS)
        .groupBy(*(col(name).cast("string") for name in _SEGMENT_COLUMNS))
        .agg(expired_count_col, count("*").alias("n_rows"))
        .where(col("n_expired") > 0)
    )
    expired_counts = Counter()
    unexpired_counts = Counter()
    affected_segments = []
    partially_expired = []
    for *values, n_expired, n_rows in collect_metadata(counts_df, "segments to expire"):
        segment = segments_by_values[tuple(values)]
        name = names_by_folders[get_segment_folders(segment)]
        expired_counts[name] += n_expired
        affected_segments.append(segment)
        if n_expired < n_rows:
            unexpired_counts[name] += n_rows - n_expired
            partially_expired.append(segment)
    if affected_segments:
        with store.transaction():
            _rewrite_unexpired_rows(store, partially_expired, unexpired_counts, now)
            store.drop(affected_segments)
            for name, n_expired in expired_counts.items():
                store.tables[name].rows_expired += n_expired
    return expired_counts


def _rewrite_unexpired_rows(
    store: WideStore, segments: list[Segment], row_counts: RowCounts, now: datetime
) -> None:
    for width, tables in group_by_width(
        store.tables[name] for name in row_counts
    ).items():
        df = store.scan_wide(width, store.segments_of(tables, segments)).drop("write")
        unexpired_df = df.join(store.lookup(tables), FOLDER_COLUMNS).where(
            ~is_expired(now, col("ttl_hours"))
        )
        store.append_wide(
            unexpired_df.select(*df.columns),
            {t.name: row_counts[t.name] for t in tables},
        )
