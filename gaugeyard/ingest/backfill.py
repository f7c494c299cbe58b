"""Backfill metric tables by upserting points on their event time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, unix_micros

from gaugeyard.functions.labels import fingerprint
from gaugeyard.operators.bounded import MAX_BROADCAST_ROWS, collect_metadata
from gaugeyard.operators.reuse import cached, cached_on_disk
from gaugeyard.operators.routing import TABLE_KEYS, get_accepted_points
from gaugeyard.operators.series import SERIES_ID_COLUMNS, get_latest_by_arrival
from gaugeyard.store.catalog import TableInfo, TableOptions
from gaugeyard.store.wide import (
    FOLDER_COLUMNS,
    WIDE,
    RowCounts,
    WideStore,
    group_by_width,
    with_cells,
)

_VALUE_COLUMNS = ("val", "tags", "fields", "arrival")
# Within a table, a series is identified by its cells, with the field cells blanked out.
_TAG_CELLS_EXPR = (
    "zip_with(columns, cells, (k, v) -> if(array_contains(field_keys, k), '', v))"
)
# Sentinel for a stored row with a null ts. It is earlier than any day that can be stored.
_NULL_TS_US = -(2**63)


def backfill(
    store: WideStore,
    requests: DataFrame,
    since: datetime | None = None,
    until: datetime | None = None,
    options: TableOptions = TableOptions(),
) -> RowCounts:
    """Upsert the requests received in [since, until) and return their point counts per table.

    ``ts`` is the point's event time, falling back to the receive time. Each (series, ts) key in the
    load is deduplicated to the latest row by arrival; adopted rows count as the earliest. Rows keep
    their arrival order, so loads may overlap, repeat or run in any order. All other rows are left
    unchanged, including duplicates, and day partitions absent from the load are not rewritten.
    """
    if since:
        requests = requests.where(col("received_at") >= since)
    if until:
        requests = requests.where(col("received_at") < until)
    timestamped = get_accepted_points(requests).withColumn(
        "ts", coalesce("point_ts", "received_at")
    )
    with store.transaction(), store.staged(
        timestamped.select(*TABLE_KEYS, "ts", *_VALUE_COLUMNS)
    ) as points:
        counts = store.evolve(points, options)
        for width, tables in group_by_width(
            store.tables[name] for name in counts
        ).items():
            _upsert_points(
                store,
                points,
                width,
                tables,
                sum(counts[table.name] for table in tables),
            )
    return counts


def _upsert_points(
    store: WideStore,
    points: DataFrame,
    width: int,
    tables: list[TableInfo],
    n_points: int,
) -> None:
    """Upsert the ``n_points`` points of ``tables`` by rewriting the affected day partitions."""
    wide = store.wide_form(points, width, tables)
    merge_keys = [*SERIES_ID_COLUMNS, "ts"]
    series_id_exprs = dict(
        zip(SERIES_ID_COLUMNS, fingerprint(*FOLDER_COLUMNS, "tag_cells"), strict=True)
    )
    table_names = {table.folders: table.name for table in tables}

    def add_series_id(df: DataFrame) -> DataFrame:
        enriched = with_cells(df, width).join(store.lookup(tables), FOLDER_COLUMNS)
        hashed = enriched.withColumn("tag_cells", expr(_TAG_CELLS_EXPR)).withColumns(
            series_id_exprs
        )
        return hashed.select(*wide.columns, *SERIES_ID_COLUMNS)

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_by_arrival(df, merge_keys, *wide.drop("ts").columns).select(
            *wide.columns
        )

    def append_rows(merged: DataFrame) -> None:
        with cached(merged) as df:
            counts = collect_metadata(
                df.groupBy(*FOLDER_COLUMNS).count(), "tables in one load"
            )
            store.append_wide(
                df, {table_names[db, table]: n_rows for db, table, n_rows in counts}
            )

    if not store.segments_of(tables):
        append_rows(deduplicate(add_series_id(wide)))
        return
    with cached_on_disk(add_series_id(wide)) as incoming:
        if affected_segments := store.segments_like(WIDE, incoming):
            existing = add_series_id(store.scan_wide(width, affected_segments))
            matched, unmatched = _split_matched_rows(existing, incoming, n_points)
            append_rows(
                unmatched.select(*wide.columns).union(
                    deduplicate(matched.unionByName(incoming))
                )
            )
            store.drop(affected_segments)
        else:
            append_rows(deduplicate(incoming))


def _split_matched_rows(
    existing: DataFrame, incoming: DataFrame, n_incoming: int
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into those that match an incoming (series, ts) key and those that don't.

    The two joins share one scan and shuffle of the existing rows only if no join key is nullable.
    Otherwise Spark adds a null filter for the semi join and scans the files a second time.
    """
    incoming_keys = incoming.select(
        *SERIES_ID_COLUMNS, unix_micros("ts").alias("loaded_us")
    ).distinct()
    if n_incoming > MAX_BROADCAST_ROWS:
        # Force a sort-merge join: Spark's size estimate, from the compressed cache, is far too low.
        incoming_keys = incoming_keys.hint("merge")
    ts_matches = coalesce(unix_micros("ts"), lit(_NULL_TS_US)) == col("loaded_us")
    join_condition = [
        *(existing[key] == incoming_keys[key] for key in SERIES_ID_COLUMNS),
        ts_matches,
    ]
    return existing.join(incoming_keys, join_condition, "semi"), existing.join(
        incoming_keys, join_condition, "anti"
    )
