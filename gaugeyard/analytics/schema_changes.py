"""Compare incoming points with a store's table schemas, without writing to the store.

``tables_df`` has one row per table: db, metric, key_tags and field_names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    map_entries,
    map_from_entries,
    min_by,
    nullif,
    struct,
    when,
)

from gaugeyard.functions.columns import flatten_arrays
from gaugeyard.operators.flatten import HOST_KEY
from gaugeyard.operators.inference import infer_columns, mark_hash_keys
from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.routing import TABLE_KEYS
from gaugeyard.operators.skew import salted_join


def plan_schema_changes(points: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Return the databases, tables, hash keys and columns to create before loading the points."""
    known_columns = flatten_arrays(array("key_tags", "field_names")).alias("known")
    databases = tables_df.select("db", lit(True).alias("db_exists")).distinct()
    is_table_row = col("column_name").isNull()
    is_new_table = col("known").isNull()
    change_type = (
        when(is_table_row, "create_table")
        .when(is_new_table & col("is_key"), "key_tag")
        .otherwise(concat(lit("add_"), "role"))
    )
    table_change = struct("metric", "column_name", change_type.alias("change_type"))
    database_change = struct(
        lit(None).alias("metric"),
        lit(None).alias("column_name"),
        lit("create_database").alias("change_type"),
    )
    changes = array(
        table_change, when(is_table_row & col("db_exists").isNull(), database_change)
    )
    return (
        mark_hash_keys(infer_columns(points))
        .join(tables_df.select(*TABLE_KEYS, known_columns), TABLE_KEYS, "left")
        .where(is_new_table | ~array_contains("known", col("column_name")))
        .join(databases, "db", "left")
        .select("db", inline(array_compact(changes)), "n_points", "first.request_id")
        .groupBy(*TABLE_KEYS, "column_name", "change_type")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def detect_tag_drift(points: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Return usage statistics for tags that are not part of their table's fixed hash key.

    For a table missing from ``tables_df``, the hash key is inferred from its first point's tags.
    """
    tag_sets = materialize(
        points.groupBy(*TABLE_KEYS, map_entries("tags").alias("pairs")).agg(
            count("*").alias("n_rows"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.min("arrival").alias("arrival"),
        )
    )
    existing_keys = tables_df.select(
        *TABLE_KEYS, coalesce("key_tags", array()).alias("key_tags")
    )
    hash_keys = (
        tag_sets.groupBy(*TABLE_KEYS)
        .agg(min_by("pairs.key", "arrival").alias("first_keys"))
        .join(existing_keys, TABLE_KEYS, "left")
        .select(*TABLE_KEYS, coalesce("key_tags", "first_keys").alias("frozen"))
    )
    non_key_tags = F.filter(
        "pairs", lambda pair: ~array_contains("frozen", pair["key"])
    )
    host = nullif(map_from_entries("pairs")[HOST_KEY], lit(""))
    return (
        salted_join(tag_sets, hash_keys, TABLE_KEYS, spread_by="arrival")
        .select("*", host.alias("host"), inline(non_key_tags).alias("tag_key", "value"))
        .groupBy(*TABLE_KEYS, "tag_key")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("value").alias("n_values"),
            count_distinct("host").alias("n_hosts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
