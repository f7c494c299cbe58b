"""Transfer metadata between the driver and the executors, guarded by size checks."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_METADATA_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_ROWS = 200_000


def collect_metadata(
    rows: DataFrame, description: str, most: int | None = None
) -> list[Row]:
    """Collect table, column or rule metadata, raising ValueError if it exceeds the row limit."""
    most = most or MAX_METADATA_ROWS
    collected_rows = rows.take(most + 1)
    if len(collected_rows) > most:
        raise ValueError(f"more than {most} {description}")
    return collected_rows


def batch_by_metadata_rows(groups: Iterable[tuple[list, int]]) -> Iterator[list]:
    """Merge (items, metadata row count) groups into batches, as far as the row limit allows."""
    batch, n_rows = [], 0
    for items, n_group_rows in groups:
        if batch and n_rows + n_group_rows > MAX_METADATA_ROWS:
            yield batch
            batch, n_rows = [], 0
        batch += items
        n_rows += n_group_rows
    if batch:
        yield batch


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side metadata rows."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_lookup_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a metadata DataFrame with a join hint: broadcast if small, otherwise sort-merge.

    In a sort-merge join, adaptive query execution splits skewed partitions.
    """
    table = _to_arrow_table(rows, schema)
    strategy = "broadcast" if table.nbytes <= MAX_BROADCAST_BYTES else "merge"
    return spark.createDataFrame(table, schema).hint(strategy)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a narrow, materialized DataFrame if its row count is small.

    Otherwise hint a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
