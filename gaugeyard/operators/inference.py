"""Infer the required tables, hash keys and columns from routed points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    inline,
    map_keys,
    min_by,
    sort_array,
    struct,
    unix_micros,
    when,
)

from gaugeyard.functions.columns import hash_prefixed_keys
from gaugeyard.operators.flatten import ARRIVAL_COLUMNS
from gaugeyard.operators.routing import TABLE_KEYS

TIME = "time"
VALUE = "value"
TAG = "tag"
FIELD = "field"
DATA_TYPES = {TIME: "timestamp", VALUE: "double", TAG: "string", FIELD: "string"}

# The null element produces the table-level row.
_COLUMN_USAGE_SQL = f"""concat(
    array(null),
    transform(coalesce(tag_keys, array()), key -> struct(key AS column_name, '{TAG}' AS role)),
    transform(coalesce(field_keys, array()), key -> struct(key AS column_name, '{FIELD}' AS role))
)"""


def infer_columns(points: DataFrame) -> DataFrame:
    """Return one row per table and ``column_name`` in use, plus a table-level row with a null name.

    ``n_points`` counts the points that have the column (all points for the table-level row), and
    ``oldest_us`` is their minimum ts. The ``first`` to arrive determines the ``role``, 'tag' or
    'field'. The tags of the table's first point form its hash key. ``ever_tag`` is true if any
    point has the column as a tag.
    """
    # Key sets and positions have low cardinality. Pre-aggregating by both leaves only numeric
    # aggregates, which need no sort, and only the distinct key sets have to be exploded.
    request_id_col, *position_cols = ARRIVAL_COLUMNS
    key_sets = (
        map_keys("tags").alias("tag_keys"),
        map_keys("fields").alias("field_keys"),
    )
    summary_aggs = (
        F.sum("n_points").alias("n_points"),
        F.min("oldest_us").alias("oldest_us"),
    )
    first_arrival = F.min(
        when(col(request_id_col).isNotNull(), struct(*ARRIVAL_COLUMNS))
    ).alias("first")
    return (
        points.groupBy(
            *TABLE_KEYS,
            *key_sets,
            *(col("arrival")[name].alias(name) for name in position_cols),
        )
        .agg(
            count("*").alias("n_points"),
            F.min(col("arrival")[request_id_col]).alias(request_id_col),
            F.min(unix_micros("ts")).alias("oldest_us"),
        )
        .groupBy(*hash_prefixed_keys(*TABLE_KEYS, "tag_keys", "field_keys"))
        .agg(*summary_aggs, first_arrival)
        .select("*", inline(expr(_COLUMN_USAGE_SQL)))
        .groupBy(*TABLE_KEYS, "column_name")
        .agg(
            *summary_aggs,
            F.min(struct("first", "role")).alias("use"),
            bool_or(col("role") == TAG).alias("ever_tag"),
        )
        .select(
            *TABLE_KEYS, "column_name", "n_points", "oldest_us", "use.*", "ever_tag"
        )
    )


def mark_hash_keys(columns_df: DataFrame) -> DataFrame:
    """Add ``is_key``, which marks the inferred columns that a new table would be partitioned by."""
    table_first_arrival = F.min("first").over(Window.partitionBy(*TABLE_KEYS))
    return columns_df.withColumn(
        "is_key", (col("role") == TAG) & (col("first") == table_first_arrival)
    )


def first_tag_keys(points: DataFrame) -> DataFrame:
    """Return the sorted tag keys (``key_tags``) and request id of each table's first point."""
    return points.groupBy(*TABLE_KEYS).agg(
        sort_array(min_by(map_keys("tags"), "arrival")).alias("key_tags"),
        F.min("arrival.request_id").alias("first_request_id"),
    )
