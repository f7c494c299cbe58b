"""A store of wide tables: one database per service, one table per metric.

A table has ``ts``, ``val`` and one string column per tag and field. Its files are partitioned by
day and then by a hash of its key tags. Rows are inserted and returned in long format (db, metric,
ts, val, tags, fields, arrival), so a single Spark job can process any number of tables.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    map_keys,
    pmod,
    posexplode,
    spark_partition_id,
    transform,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from gaugeyard.functions.columns import ColumnLike
from gaugeyard.functions.times import DAY, EPOCH, HOUR, to_micros, partition_day
from gaugeyard.operators.bounded import (
    collect_metadata,
    create_local_df,
    create_lookup_df,
)
from gaugeyard.operators.flatten import ARRIVAL_TYPE
from gaugeyard.operators.inference import DATA_TYPES, TAG, TIME, VALUE, infer_columns
from gaugeyard.operators.routing import TABLE_KEYS
from gaugeyard.operators.skew import SKEW_THRESHOLD_ROWS, repartition_small_scan
from gaugeyard.store.catalog import ColumnInfo, TableInfo, TableOptions
from gaugeyard.store.group import TableLayout, Segment, TableGroup

FOLDER_COLUMNS = ["database", "table"]
LEAF_PARTITION_COLUMNS = [*FOLDER_COLUMNS, "day", "bucket"]

# A key can be a tag on one row and a field on the next, so each row lists its field keys.
WIDE = TableLayout(
    "tables",
    f"""ts timestamp, val double, arrival {ARRIVAL_TYPE}, field_keys array<string>,
        write string, database string, table string, day date, bucket int""",
    partition_by=(*FOLDER_COLUMNS, "day"),
)

# Rebuild the tags and fields maps from a stored row's ``cells`` and its table's ``columns``.
_MAP_EXPRESSIONS = (
    """map_filter(
        map_from_arrays(columns, slice(cells, 1, size(columns))),
        (k, v) -> v != '' AND NOT array_contains(field_keys, k)) AS tags""",
    """map_filter(
        map_from_arrays(
            field_keys, transform(field_keys, k -> cells[array_position(columns, k) - 1])),
        (k, v) -> v != '') AS fields""",
)

RowCounts = dict[tuple[str, str], int]


class WideStore(TableGroup):
    """The wide tables at a location. ``tables`` maps each (db, metric) to its definition."""

    tables: dict[tuple[str, str], TableInfo]

    # Value columns precede the tags and fields; hidden columns only record provenance.
    value_columns: tuple[str, ...] = ("ts", "val")
    hidden_columns: tuple[str, ...] = ("arrival",)

    def create_table(self, table: TableInfo) -> TableInfo:
        """Register a table and, implicitly, its database. Return an existing table unchanged."""
        with self.transaction():
            return self.tables.setdefault(table.name, table)

    def insert(
        self, points: DataFrame, options: TableOptions = TableOptions()
    ) -> RowCounts:
        """Append points, creating missing tables and columns, and return row counts per table.

        ``points`` is read twice, so cache it if it is expensive to compute.
        """
        with self.transaction():
            table_stats = self._evolve(points, options)
            row_counts = {name: stats.n_points for name, stats in table_stats.items()}
            for write_path in {
                segment.write_path for segment in self.write_points(points, row_counts)
            }:
                self._oldest_us[write_path] = min(
                    stats.oldest_us or 0 for stats in table_stats.values()
                )
        return row_counts

    def evolve(
        self, points: DataFrame, options: TableOptions = TableOptions()
    ) -> RowCounts:
        """Create the tables and columns that the points need and return row counts per table."""
        with self.transaction():
            return {
                name: stats.n_points
                for name, stats in self._evolve(points, options).items()
            }

    def write_points(self, points: DataFrame, row_counts: RowCounts) -> list[Segment]:
        """Append points with known ``row_counts`` to tables that already have all their columns."""
        new_segments = []
        with self.transaction():
            for width, tables in group_by_width(
                self.tables[name] for name in row_counts
            ).items():
                wide_df = self.wide_form(points, width, tables)
                new_segments += self.append_wide(
                    wide_df, {t.name: row_counts[t.name] for t in tables}
                )
        return new_segments

    def wide_form(
        self, points: DataFrame, width: int, tables: Sequence[TableInfo]
    ) -> DataFrame:
        """Convert the tables' points to the file schema, with ``width`` tag and field columns."""

        def cell_expr(i: int) -> Column:
            name_sql = f"get(columns, {i})"
            return F.expr(
                f"coalesce(tags[{name_sql}], fields[{name_sql}], '') AS {slot(i)}"
            )

        def key_value_sql(i: int) -> str:
            key = f"get(key_tags, {i})"
            return f"if({i} < size(key_tags), coalesce(tags[{key}], fields[{key}], ''), NULL)"

        return points.join(self.lookup(tables), TABLE_KEYS).select(
            *self.value_columns,
            *map(cell_expr, range(width)),
            coalesce(_prevent_codegen_fusion(map_keys("fields")), array()).alias(
                "field_keys"
            ),
            *self.hidden_columns,
            *FOLDER_COLUMNS,
            partition_day("ts").alias("day"),
            _bucket_expr(tables, key_value_sql),
        )

    def with_buckets(
        self, wide_df: DataFrame, width: int, tables: Sequence[TableInfo]
    ) -> DataFrame:
        """Add ``bucket`` to rows in the file schema by hashing their table's key tag values."""

        def get_bucket_spec(table: TableInfo) -> tuple:
            positions = {name: i for i, name in enumerate(table.columns)}
            return (
                *table.folders,
                [positions[key] for key in table.key_tags],
                table.partitions,
            )

        schema = "database string, table string, key_slots array<int>, partitions int"
        bucket_specs_df = create_lookup_df(
            self.spark, map(get_bucket_spec, tables), schema
        )
        bucket = _bucket_expr(tables, lambda i: f"get(cells, get(key_slots, {i}))")
        joined_df = with_cells(wide_df, width).join(bucket_specs_df, FOLDER_COLUMNS)
        return joined_df.withColumn(
            "field_keys", _prevent_codegen_fusion("field_keys")
        ).select(*wide_df.columns, bucket)

    def append_wide(self, wide_df: DataFrame, row_counts: RowCounts) -> list[Segment]:
        """Append rows in the file schema, given the expected ``row_counts`` per table.

        A table with more than one core's share of the rows is salted, since they may all belong
        to one series. Adaptive query execution then splits and coalesces partitions by byte size.
        """
        cores = self.spark.sparkContext.defaultParallelism
        n_rows = sum(row_counts.values())
        rows_per_salt = max(n_rows / cores, SKEW_THRESHOLD_ROWS)
        salt_counts = (
            (*self.tables[name].folders, math.ceil(n / rows_per_salt))
            for name, n in row_counts.items()
        )
        salted_df = wide_df.join(
            create_lookup_df(
                self.spark, salt_counts, "database string, table string, salt int"
            ),
            FOLDER_COLUMNS,
        ).withColumn("salt", spark_partition_id() % col("salt"))
        return self.write_wide(
            salted_df.hint("rebalance", *LEAF_PARTITION_COLUMNS, "salt").drop("salt"),
            n_rows,
        )

    def write_wide(self, wide_df: DataFrame, n_rows: int) -> list[Segment]:
        """Append file-schema rows without a shuffle; commit only if ``n_rows`` are written."""
        observation = Observation()
        observed_df = wide_df.observe(observation, count(lit(1)).alias("n_rows"))
        with self.transaction():
            new_segments = self.write(
                WIDE,
                observed_df.sortWithinPartitions(*LEAF_PARTITION_COLUMNS, "ts"),
                "bucket",
            )
            if observation.get["n_rows"] != n_rows:
                raise RuntimeError(
                    f"wrote {observation.get['n_rows']} rows instead of {n_rows}"
                )
        return new_segments

    def table(
        self,
        db: str,
        metric: str,
        key: Mapping[str, str] | None = None,
        now: datetime | None = None,
    ) -> DataFrame:
        """Read one table in wide format. ``key`` filters on key tag values and prunes to one bucket.

        If ``now`` is given, rows expired by then are excluded even if they are not yet deleted.
        """
        table = self.tables[db, metric]
        df = self.scan_table(table, now=now)
        if key is not None:
            if unknown_tags := set(key) - set(table.key_tags):
                raise ValueError(f"not key tags of {metric}: {sorted(unknown_tags)}")
            key_values = {name: key.get(name, "") for name in table.key_tags}
            df = df.where(col("bucket") == bucket_literal(table, key_values.values()))
            for name, value in key_values.items():
                df = df.where(col(get_physical_column_names(table)[name]) == value)
        return self.named(table, df)

    def scan_table(
        self,
        table: TableInfo,
        candidates: Sequence[Segment] | None = None,
        now: datetime | None = None,
    ) -> DataFrame:
        """Read one table in the file schema, excluding rows that have expired by ``now``."""
        segments = self._not_expired(self.segments_of([table], candidates), now)
        df = self.scan_wide(len(table.columns), segments)
        return df.where(~is_expired(now, lit(table.ttl_hours))) if now else df

    def named(self, table: TableInfo, wide_df: DataFrame) -> DataFrame:
        """Select a table's user-facing columns, mapping physical names to logical names."""
        aliased_cols = (
            col(physical).alias(name)
            for name, physical in get_physical_column_names(table).items()
        )
        return wide_df.select(*self.value_columns, *aliased_cols)

    def table_sizes(self, now: datetime | None = None) -> DataFrame:
        """Return ``n_rows`` and ``oldest_ts`` for every table, excluding rows expired by ``now``."""
        df = self.scan_wide(0, self._not_expired(self.segments(WIDE), now))
        if now:
            df = df.join(self.lookup(), FOLDER_COLUMNS).where(
                ~is_expired(now, col("ttl_hours"))
            )
        zero_counts_df = self.lookup().select(
            *FOLDER_COLUMNS, lit(0).alias("n"), lit(None).alias("ts")
        )
        return (
            df.select(*FOLDER_COLUMNS, lit(1).alias("n"), "ts")
            .union(zero_counts_df)
            .groupBy(*FOLDER_COLUMNS)
            .agg(F.sum("n").alias("n_rows"), F.min("ts").alias("oldest_ts"))
            .join(self.lookup(), FOLDER_COLUMNS)
            .select(*TABLE_KEYS, "n_rows", "oldest_ts")
        )

    def points(self, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Read all tables in long format, with ``day`` and ``bucket``. Maps omit empty values."""

        def read_long_format(width: int, tables: list[TableInfo]) -> DataFrame:
            # Spark packs the largest files into one task, and in a small store they hold most rows.
            df = repartition_small_scan(
                self.scan_wide(width, self.segments_of(tables, segments)), waves=4
            )
            joined_df = with_cells(df, width).join(self.lookup(tables), FOLDER_COLUMNS)
            return joined_df.selectExpr(
                *TABLE_KEYS,
                *self.value_columns,
                *_MAP_EXPRESSIONS,
                *self.hidden_columns,
                "day",
                "bucket",
            )

        return self._union_by_width(read_long_format)

    def totals(self, *group_cols: str, **aggregates: Column) -> DataFrame:
        """Aggregate rows by table, ``tags``, ``fields`` and ``group_cols``.

        Rows are grouped on their physical columns, so the expensive maps are built once per group.
        Rows that differ only in empty values may form separate groups, so callers must re-aggregate.
        """
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]

        def aggregate_tables(width: int, tables: list[TableInfo]) -> DataFrame:
            df = self.scan_wide(width, self.segments_of(tables))
            grouped = df.groupBy(
                *FOLDER_COLUMNS, *group_cols, "field_keys", *map(slot, range(width))
            )
            joined_df = with_cells(grouped.agg(*agg_exprs), width).join(
                self.lookup(tables), FOLDER_COLUMNS
            )
            return joined_df.selectExpr(
                *TABLE_KEYS, *_MAP_EXPRESSIONS, *group_cols, *aggregates
            )

        return self._union_by_width(aggregate_tables)

    def column_usage(self) -> DataFrame:
        """Return each column's ``n_filled`` and its table's ``n_rows``, skipping empty tables."""

        def count_non_empty(width: int, tables: list[TableInfo]) -> DataFrame:
            filled_counts = array(
                *(F.expr(f"count_if({slot(i)} != '')") for i in range(width))
            )
            return (
                self.scan_wide(width, self.segments_of(tables))
                .groupBy(*FOLDER_COLUMNS)
                .agg(
                    count("*").alias("n_rows"),
                    filled_counts.cast("array<bigint>").alias("filled"),
                )
                .join(self.lookup(tables), FOLDER_COLUMNS)
                .select("*", posexplode("columns").alias("i", "column_name"))
                .select(
                    *TABLE_KEYS,
                    "column_name",
                    "n_rows",
                    get("filled", "i").alias("n_filled"),
                )
            )

        return self._union_by_width(count_non_empty)

    def scan_wide(self, width: int, segments: Sequence[Segment]) -> DataFrame:
        """Read segments in the file schema, with ``width`` tag and field columns."""
        return self.scan(WIDE, file_schema(width), segments)

    def segments_of(
        self, tables: Iterable[TableInfo], candidates: Sequence[Segment] | None = None
    ) -> list[Segment]:
        """Return the segments of the given tables, optionally limited to ``candidates``."""
        table_folders = {table.folders for table in tables}
        candidates = self.segments(WIDE) if candidates is None else candidates
        return [
            segment
            for segment in candidates
            if get_segment_folders(segment) in table_folders
        ]

    def segments_between(self, first_day: date, last_day: date) -> list[Segment]:
        """Return the segments in an inclusive date range, so reads can skip listing the others."""
        return [s for s in self.segments(WIDE) if first_day <= s.day() <= last_day]

    def none_older_than(self, segment: Segment) -> int:
        """Return a lower bound on the segment's timestamps, in epoch microseconds."""
        day_start_us = to_micros(segment.day() - EPOCH.date())
        return max(day_start_us, self._oldest_us.get(segment.write_path, day_start_us))

    def cutoffs(self, now: datetime) -> dict[tuple[str, str], int]:
        """Return each table's retention cutoff in epoch microseconds, keyed by its folders."""
        now_us = to_micros(now - EPOCH)
        return {
            t.folders: now_us - t.ttl_hours * to_micros(HOUR)
            for t in self.tables.values()
        }

    def lookup(self, tables: Iterable[TableInfo] | None = None) -> DataFrame:
        """Return the definitions of the given tables (default: all) for joining to their rows."""
        rows = (
            (
                *t.name,
                *t.folders,
                t.key_tags,
                list(t.columns),
                t.partitions,
                t.ttl_hours,
            )
            for t in (self.tables.values() if tables is None else tables)
        )
        schema = """db string, metric string, database string, table string,
            key_tags array<string>, columns array<string>, partitions int, ttl_hours int"""
        return create_lookup_df(self.spark, rows, schema)

    def registry(self) -> DataFrame:
        """Return one row per table and column, with its role, data type and when it was added."""

        def describe_columns(table: TableInfo) -> Iterator[tuple]:
            roles = zip(self.value_columns, (TIME, VALUE), strict=False)
            fixed_columns = {
                name: ColumnInfo(role, table.first_request_id) for name, role in roles
            }
            for name, column in (fixed_columns | table.columns).items():
                attributes = (
                    column.role,
                    DATA_TYPES[column.role],
                    name in table.key_tags,
                )
                yield *table.name, name, *attributes, column.added_later, column.first_request_id

        schema = """db string, metric string, column_name string, column_role string,
            data_type string, is_key boolean, added_later boolean, first_request_id bigint"""
        rows = (
            row for table in self.tables.values() for row in describe_columns(table)
        )
        return create_local_df(self.spark, rows, schema)

    def _not_expired(
        self, segments: list[Segment], now: datetime | None
    ) -> list[Segment]:
        """Prune days that ended before the cutoff, keeping the partition for null timestamps."""
        if now is None:
            return segments
        cutoffs = self.cutoffs(now)

        def may_have_unexpired_rows(segment: Segment) -> bool:
            day_offset = segment.day() - EPOCH.date()
            return (
                not day_offset
                or to_micros(day_offset + DAY) > cutoffs[get_segment_folders(segment)]
            )

        return list(filter(may_have_unexpired_rows, segments))

    def _union_by_width(
        self, read_group: Callable[[int, list[TableInfo]], DataFrame]
    ) -> DataFrame:
        groups = group_by_width(self.tables.values()) or {0: []}
        return reduce(
            DataFrame.unionByName, (read_group(*group) for group in groups.items())
        )

    def _evolve(
        self, points: DataFrame, options: TableOptions
    ) -> dict[tuple[str, str], Row]:
        table_stats, column_stats = {}, defaultdict(list)
        for row in collect_metadata(infer_columns(points), "columns in one load"):
            if row.column_name is None:
                table_stats[row.db, row.metric] = row
            else:
                column_stats[row.db, row.metric].append(row)
        for name, stats in table_stats.items():
            self._evolve_table(name, stats.first, column_stats[name], options)
        return table_stats

    def _evolve_table(
        self,
        name: tuple[str, str],
        first_arrival: Row | None,
        column_stats: list[Row],
        options: TableOptions,
    ) -> None:
        """Create a table or add its new columns. ``first_arrival`` is None for unordered rows."""
        is_new = name not in self.tables
        if is_new:
            key_tags = [
                s.column_name
                for s in column_stats
                if first_arrival and s.first == first_arrival and s.role == TAG
            ]
            self.create_table(
                TableInfo.new(
                    *name, key_tags, options, first_arrival and first_arrival.request_id
                )
            )
        table = self.tables[name]
        for stats in sorted(column_stats, key=lambda s: (s.first or (), s.column_name)):
            added_later = not is_new or stats.first != first_arrival
            column = ColumnInfo(
                stats.role, stats.first and stats.first.request_id, added_later
            )
            table.add_column(stats.column_name, column)
        tags = {stats.column_name for stats in column_stats if stats.ever_tag}
        table.late_tags = sorted(tags.union(table.late_tags).difference(table.key_tags))

    def _state(self) -> dict:
        write_paths = {segment.write_path for segment in self.segments(WIDE)}
        self._oldest_us = {
            path: ts_us
            for path, ts_us in self._oldest_us.items()
            if path in write_paths
        }
        tables = [asdict(table) for table in self.tables.values()]
        self.properties |= {"tables": tables, "oldest_us": self._oldest_us}
        return super()._state()

    def _restore(self, state: dict) -> None:
        super()._restore(state)
        self._oldest_us: dict[str, int] = self.properties.get("oldest_us", {})
        tables = map(TableInfo.from_dict, self.properties.get("tables", ()))
        self.tables = {table.name: table for table in tables}


def is_expired(now: datetime, ttl_hours: Column) -> Column:
    """Return whether ``ts`` is before ``now`` minus the TTL. Rows with a null ``ts`` never expire."""
    cutoff_us = to_micros(now - EPOCH) - ttl_hours.cast("bigint") * to_micros(HOUR)
    return col("ts").isNotNull() & (unix_micros("ts") < cutoff_us)


def file_schema(width: int) -> StructType:
    """Return the file schema, including partition columns, with ``width`` tag and field columns."""
    schema = WIDE.schema
    for i in range(width):
        # A column default, unlike a coalesce, preserves predicate pushdown to the Parquet reader.
        schema.add(slot(i), "string", metadata={"EXISTS_DEFAULT": "''"})
    return schema


def with_cells(wide_df: DataFrame, width: int) -> DataFrame:
    """Add a ``cells`` array of tag and field values to rows in the file schema.

    Call this before a join. Otherwise Spark inlines the array into any lambda function that uses
    it and rebuilds it for every element, without codegen.
    """
    cells_sql = ", ".join(f"coalesce({slot(i)}, '')" for i in range(width))
    return wide_df.withColumn(
        "cells", F.expr(f"cast(array({cells_sql}) AS array<string>)")
    )


def bucket_literal(table: TableInfo, key_values: Iterable[str]) -> Column:
    """Return the hash bucket for the given key tag values as a constant expression."""
    return hash_bucket(array(*map(lit, key_values)), lit(table.partitions))


def hash_bucket(key_values: Column, n_buckets: Column) -> Column:
    """Return the hash bucket for an array of a table's key tag values, in key order."""
    return pmod(xxhash64(key_values), n_buckets).cast("int")


def slot(position: int) -> str:
    """Return the physical name of the tag or field column at this position."""
    return f"c{position}"


def get_physical_column_names(table: TableInfo) -> dict[str, str]:
    """Map each of a table's tags and fields to its physical column name."""
    return {name: slot(position) for position, name in enumerate(table.columns)}


def get_segment_folders(segment: Segment) -> tuple[str, str]:
    """Return a segment's database and table folder names."""
    partition_values = segment.values
    return partition_values["database"], partition_values["table"]


def group_by_width(tables: Iterable[TableInfo]) -> dict[int, list[TableInfo]]:
    """Group tables by column count (up to 64, 512, 4096, ...), keyed by each group's maximum width.

    Each group shares one Spark job, so a very wide table does not slow down all the others.
    """
    groups = defaultdict(list)
    for table in tables:
        groups[math.ceil(math.log2(max(len(table.columns), 64)) / 3)].append(table)
    return {
        max(len(table.columns) for table in group): group for group in groups.values()
    }


def _bucket_expr(
    tables: Sequence[TableInfo], key_value_sql: Callable[[int], str]
) -> Column:
    """Build the ``bucket`` column from a function that returns SQL for a row's i-th key value.

    The value must be null past the end of the table's key, since the hash skips nulls. Unrolling
    the expressions enables codegen, which is not available inside a lambda function.
    """
    values_sql = ", ".join(
        map(key_value_sql, range(max(len(table.key_tags) for table in tables)))
    )
    return hash_bucket(F.expr(f"array({values_sql})"), col("partitions")).alias(
        "bucket"
    )


def _prevent_codegen_fusion(array_col: ColumnLike) -> Column:
    """Wrap an array in an identity transform, for projections with an expression per column or key.

    The lambda stops whole-stage codegen from fusing them into a method too large to JIT-compile.
    """
    return transform(array_col, lambda item: item)
