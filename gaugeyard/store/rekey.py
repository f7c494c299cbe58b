"""Repartition tables with a new hash key or partition count."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from gaugeyard.operators.bounded import collect_metadata
from gaugeyard.store.catalog import TableInfo
from gaugeyard.store.wide import FOLDER_COLUMNS, RowCounts, WideStore, group_by_width


def rekey(
    store: WideStore,
    db: str,
    metric: str,
    key_tags: Sequence[str] | None = None,
    partitions: int | None = None,
) -> RowCounts:
    """Change a table's key tags, partition count or both, and return the rewritten row counts.

    Row values are unchanged, and the table switches to the new layout in a single commit. If it
    already has that layout, nothing is written.
    """
    return _rewrite_tables(
        store, [_with_partitioning(store.tables[db, metric], key_tags, partitions)]
    )


def rekey_drifted(store: WideStore, partitions: int | None = None) -> RowCounts:
    """Repartition every table that has late-arriving tags, adding them to its hash key."""
    drifted_tables = (table for table in store.tables.values() if table.late_tags)
    return _rewrite_tables(
        store,
        [
            _with_partitioning(t, t.key_tags + t.late_tags, partitions)
            for t in drifted_tables
        ],
    )


def _with_partitioning(
    table: TableInfo, key_tags: Sequence[str] | None, partitions: int | None
) -> TableInfo:
    if key_tags is not None:
        if not key_tags:
            raise ValueError("a hash key needs at least one column")
        if unknown_tags := set(key_tags) - set(table.columns):
            raise ValueError(f"not columns of {table.metric}: {sorted(unknown_tags)}")
        non_key_tags = {*table.key_tags, *table.late_tags}.difference(key_tags)
        table = replace(
            table, key_tags=sorted(set(key_tags)), late_tags=sorted(non_key_tags)
        )
    if partitions is not None:
        if partitions < 1:
            raise ValueError(f"partitions must be at least 1, not {partitions}")
        table = replace(table, partitions=partitions)
    return table


def _rewrite_tables(store: WideStore, target_tables: Iterable[TableInfo]) -> RowCounts:
    changed_tables = [
        table for table in target_tables if table != store.tables[table.name]
    ]
    if not changed_tables:
        return {}
    rewritten_counts = {}
    with store.transaction():
        store.tables |= {table.name: table for table in changed_tables}
        for width, tables in group_by_width(changed_tables).items():
            segments, names_by_folders = store.segments_of(tables), {
                t.folders: t.name for t in tables
            }
            df = store.scan_wide(width, segments).drop("write", "bucket")
            totals = collect_metadata(df.groupBy(*FOLDER_COLUMNS).count(), "tables")
            row_counts = {
                names_by_folders[database, table]: n_rows
                for database, table, n_rows in totals
            }
            if row_counts:
                store.append_wide(store.with_buckets(df, width, tables), row_counts)
            store.drop(segments)
            rewritten_counts |= row_counts
    return rewritten_counts
