"""Tables with user-defined schemas, and typed bulk inserts into any table in a store."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit
from pyspark.sql.types import DataType

from gaugeyard.functions.columns import coalesce_empty
from gaugeyard.functions.times import partition_day
from gaugeyard.operators.inference import FIELD
from gaugeyard.operators.reuse import cached
from gaugeyard.store.catalog import TableInfo, folder_name
from gaugeyard.store.group import TableLayout
from gaugeyard.store.wide import (
    FOLDER_COLUMNS,
    WIDE,
    WideStore,
    hash_bucket,
    slot,
    get_physical_column_names,
)


class TypedColumn(NamedTuple):
    """A column definition. ``default`` is a JSON value cast to ``data_type``; timestamps use ISO 8601."""

    name: str
    data_type: str
    default: str | float | bool | None = None
    not_null: bool = False


class InvalidBatchError(ValueError):
    """Raised when an entire batch is rejected because ``column`` failed validation."""

    def __init__(self, column: str, reason: str):
        super().__init__(f"column {column!r} {reason}")
        self.column = column


def declare_table(
    store: WideStore, db: str, table: str, columns: Sequence[TypedColumn]
) -> None:
    """Create a table if it does not exist, implicitly creating its database."""
    if not columns or len({column.name for column in columns}) < len(columns):
        raise ValueError("a table needs at least one column, and no name twice")
    if (db, table) not in table_names(store):
        normalized_cols = [
            column._replace(data_type=DataType.fromDDL(column.data_type).simpleString())
            for column in columns
        ]
        with store.transaction():
            store.properties.setdefault("typed_tables", {}).setdefault(db, {})[
                table
            ] = normalized_cols


def table_names(store: WideStore) -> list[tuple[str, str]]:
    """Return (db, table) for every table, whether declared or created by a load."""
    declared_tables = store.properties.get("typed_tables", {})
    return sorted(
        {
            *store.tables,
            *((db, table) for db in declared_tables for table in declared_tables[db]),
        }
    )


def get_table_columns(store: WideStore, db: str, table: str) -> list[TypedColumn]:
    """Return the column definitions of a declared or metric table."""
    if (db, table) not in store.tables:
        declared_tables = store.properties.get("typed_tables", {}).get(db, {})
        if table not in declared_tables:
            raise KeyError(f"no table {table!r} in database {db!r}")
        return [TypedColumn(*column) for column in declared_tables[table]]
    column_types = {field.name: field.dataType.simpleString() for field in WIDE.schema}
    return [
        *(
            TypedColumn(name, column_types[name], not_null=name == "ts")
            for name in store.value_columns
        ),
        *(TypedColumn(name, "string", "") for name in store.tables[db, table].columns),
    ]


def read_declared(store: WideStore, db: str, table: str) -> DataFrame:
    """Read a declared table."""
    columns = get_table_columns(store, db, table)
    return store.read(_build_layout(db, table, columns)).toDF(
        *(column.name for column in columns)
    )


def insert_batch(store: WideStore, db: str, table: str, batch_df: DataFrame) -> int:
    """Append a batch to a declared or metric table and return the number of rows written.

    Columns are matched by exact name. Omitted columns use their defaults, and explicit nulls are
    preserved. An unknown or duplicate column, a type mismatch or a NOT NULL violation raises
    :class:`InvalidBatchError`, and nothing is stored.
    """
    columns = get_table_columns(store, db, table)
    aligned_df = _bind_columns(batch_df, columns)
    if (db, table) in store.tables:
        with cached(aligned_df):
            return _append_to_wide(
                store,
                store.tables[db, table],
                aligned_df,
                _validate_and_count(aligned_df, columns),
            )
    layout = _build_layout(db, table, columns)
    with store.transaction():
        return _validate_and_count(
            store.read(layout, store.write(layout, aligned_df)), columns
        )


def _build_layout(db: str, table: str, columns: Sequence[TypedColumn]) -> TableLayout:
    schema_ddl = ", ".join(
        f"{slot(i)} {column.data_type}" for i, column in enumerate(columns)
    )
    return TableLayout(f"typed-{folder_name(db)}-{folder_name(table)}", schema_ddl)


def _bind_columns(batch_df: DataFrame, columns: Sequence[TypedColumn]) -> DataFrame:
    """Align the batch to the table schema, filling in defaults and naming columns by position."""
    column_types = {column.name: column.data_type for column in columns}
    name_counts = Counter(batch_df.columns)
    for name, data_type in batch_df.dtypes:
        if name not in column_types:
            raise InvalidBatchError(name, "is not in the table")
        if name_counts[name] > 1:
            raise InvalidBatchError(name, "is bound more than once")
        if data_type not in (column_types[name], "void"):
            raise InvalidBatchError(
                name, f"is {data_type} and not {column_types[name]}"
            )
    input_aliases = {name: f"given{i}" for i, name in enumerate(batch_df.columns)}
    projection = (
        (col(input_aliases[name]) if name in input_aliases else lit(default))
        .cast(data_type)
        .alias(slot(i))
        for i, (name, data_type, default, _) in enumerate(columns)
    )
    return batch_df.toDF(*input_aliases.values()).select(*projection)


def _validate_and_count(df: DataFrame, columns: Sequence[TypedColumn]) -> int:
    required_cols = {
        column.name: slot(i) for i, column in enumerate(columns) if column.not_null
    }
    n_rows, *non_null_counts = df.agg(
        count("*"), *map(count, required_cols.values())
    ).first()
    for name, n_non_null in zip(required_cols, non_null_counts, strict=True):
        if n_non_null < n_rows:
            raise InvalidBatchError(name, f"is null in {n_rows - n_non_null} rows")
    return n_rows


def _append_to_wide(
    store: WideStore, table: TableInfo, df: DataFrame, n_rows: int
) -> int:
    physical_names = get_physical_column_names(table)
    field_keys = [
        name for name, column in table.columns.items() if column.role == FIELD
    ]
    key_values = array(*(coalesce_empty(physical_names[key]) for key in table.key_tags))
    storage_cols = dict(zip(FOLDER_COLUMNS, map(lit, table.folders), strict=True)) | {
        "field_keys": lit(field_keys).cast("array<string>"),
        "day": partition_day("ts"),
        "bucket": hash_bucket(key_values, lit(table.partitions)),
    }
    if n_rows:
        wide_df = df.toDF(*store.value_columns, *physical_names.values()).withColumns(
            storage_cols
        )
        store.append_wide(wide_df, {table.name: n_rows})
    return n_rows
