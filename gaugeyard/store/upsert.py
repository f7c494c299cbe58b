"""Incrementally update aggregate tables without rescanning their source rows.

The upserts merge existing and incoming rows column by column, using the aggregate function passed
under each column's name, such as ``n_rows=F.sum``.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gaugeyard.operators.reuse import cached
from gaugeyard.store.group import TableLayout, TableGroup

MergeFunction = Callable[[Column], Column]

COMPACTION_WRITE_THRESHOLD = 8


def upsert_in_place(
    tables: TableGroup,
    layout: TableLayout,
    updates_df: DataFrame,
    keys: Sequence[str],
    **merge_fns: MergeFunction,
) -> None:
    """Upsert rows whose key determines their partition. Only affected partitions are read."""
    with cached(updates_df) as cached_df:
        affected_segments = tables.segments_like(layout, cached_df)
        combined_df = tables.read(layout, affected_segments).unionByName(cached_df)
        tables.replace(
            layout,
            affected_segments,
            _merge_by_key(combined_df, [*keys, *layout.partition_by], merge_fns),
        )


def upsert_and_repartition(
    tables: TableGroup,
    layout: TableLayout,
    updates_df: DataFrame,
    keys: Sequence[str],
    last_active: Column,
    **merge_fns: MergeFunction,
) -> None:
    """Upsert rows into a table partitioned by each row's ``last_active`` time.

    Frequently updated rows move to the newest partition. Inactive rows, eventually the vast
    majority, remain in older partitions that are scanned for keys but no longer rewritten.
    """
    (partition_col,) = layout.partition_by
    with cached(updates_df) as cached_df:
        affected_segments = tables.segments_holding(layout, cached_df.select(*keys))
        combined_df = (
            tables.read(layout, affected_segments)
            .drop(partition_col)
            .unionByName(cached_df)
        )
        merged_df = _merge_by_key(combined_df, keys, merge_fns).withColumn(
            partition_col, last_active
        )
        tables.replace(layout, affected_segments, merged_df)


def append_and_compact(
    tables: TableGroup,
    layout: TableLayout,
    updates_df: DataFrame,
    merge_rows: Callable[[DataFrame], DataFrame],
) -> int:
    """Append updates to a table partitioned by ``level`` and merged on read with ``merge_rows``.

    Use this when the key does not determine the partition. Existing rows are never looked up.
    Instead, once a level holds eight writes they are compacted into one write at the next level,
    so a row is rewritten once per eightfold growth of the history. Returns the final level that
    the updates were written to.
    """
    with tables.transaction():
        for level in count():
            tables.append(layout, updates_df.withColumn("level", lit(level)))
            level_segments = [
                s for s in tables.segments(layout) if s.values["level"] == str(level)
            ]
            if len(level_segments) < COMPACTION_WRITE_THRESHOLD:
                return level
            updates_df = merge_rows(tables.read(layout, level_segments))
            tables.drop(level_segments)


def _merge_by_key(
    df: DataFrame, keys: Sequence[str], merge_fns: Mapping[str, MergeFunction]
) -> DataFrame:
    agg_exprs = (
        merge_fn(col(name)).alias(name) for name, merge_fn in merge_fns.items()
    )
    return df.groupBy(*keys).agg(*agg_exprs)
