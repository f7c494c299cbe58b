"""Group points with map-typed tags into time series.

A series name consists of db, metric and the tags serialized as a label. Labels are long and cost
several times as much to build as reading the row, so per-sample operations use compact ids
instead, and the names are joined to the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    max_by,
    struct,
    when,
)

from gaugeyard.functions.columns import ColumnLike, column, hash_prefixed_keys
from gaugeyard.functions.labels import as_label, non_empty_pairs, fingerprint
from gaugeyard.functions.numbers import is_finite
from gaugeyard.operators.ordered import MergeableAggregate
from gaugeyard.operators.routing import SERIES_KEYS, TABLE_KEYS

# The two halves of a series' fingerprint.
SERIES_ID_COLUMNS = ["id_high", "id_low"]


def series_id() -> list[Column]:
    """Return the expressions that compute a point's ``SERIES_ID_COLUMNS``."""
    id_parts = fingerprint(*TABLE_KEYS, non_empty_pairs("tags"))
    return [
        part.alias(name) for part, name in zip(id_parts, SERIES_ID_COLUMNS, strict=True)
    ]


def get_series_names(points_df: DataFrame) -> DataFrame:
    """Return one row per series with its id and name."""
    # Without the filter on count, Spark would optimize away this grouping and label every point.
    distinct_tags_df = (
        points_df.groupBy(*TABLE_KEYS, "tags").count().where(col("count") > 0)
    )
    return distinct_tags_df.select(
        *series_id(), *TABLE_KEYS, as_label("tags")
    ).distinct()


def get_samples(points_df: DataFrame, *series_keys: ColumnLike) -> DataFrame:
    """Return the maximum finite ``val`` for each combination of ``series_keys`` and ``ts``."""
    finite_df = points_df.where(is_finite("val")).select(*series_keys, "ts", "val")
    return finite_df.groupBy(*finite_df.columns[:-1]).agg(F.max("val").alias("val"))


def count_aggregate(condition: Column | None = None) -> MergeableAggregate:
    """Return a mergeable aggregate that counts all rows, or only those matching ``condition``."""
    return F.sum, lit(1) if condition is None else when(condition, 1).otherwise(0)


def aggregate_by_series(
    points_df: DataFrame, *by: Column, **aggregates: MergeableAggregate
) -> DataFrame:
    """Aggregate points by series name and the ``by`` columns.

    Points are pre-aggregated by their raw tags so that labels are built only once per group.
    Groups with the same label are then merged.
    """
    raw_tag_columns = (
        map_keys("tags").alias("_keys"),
        map_values("tags").alias("_values"),
    )
    return (
        points_df.groupBy(*hash_prefixed_keys(*by, *TABLE_KEYS, *raw_tag_columns))
        .agg(
            *(
                agg_func(column(value)).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .withColumn("tags", map_from_arrays("_keys", "_values"))
        .withColumn("tags", as_label("tags"))
        .groupBy(*hash_prefixed_keys(*SERIES_KEYS, *points_df.select(*by).columns))
        .agg(
            *(
                agg_func(col(name)).alias(name)
                for name, (agg_func, _) in aggregates.items()
            )
        )
        .drop("_hash")
    )


def get_latest_by_arrival(
    points_df: DataFrame, keys: Sequence[str], *value_columns: str
) -> DataFrame:
    """Return ``value_columns`` from the last point to arrive per key, so corrections take effect.

    A point with a null ``arrival`` is treated as the earliest.
    """
    latest_values = max_by(struct(*value_columns), struct("arrival")).alias("_winner")
    return (
        points_df.groupBy(*hash_prefixed_keys(*keys))
        .agg(latest_values)
        .select(*keys, "_winner.*")
    )
