"""Strict load validation for stores that cannot add tag columns to an existing table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    map_keys,
    struct,
    when,
)

from gaugeyard.operators.routing import TABLE_KEYS

LATE_TAG, ABANDONED = "late_tag", "abandoned"


def mark_late_tags(points_df: DataFrame, frozen_keys_df: DataFrame) -> DataFrame:
    """Mark points as rejected if they have a tag that is not in their table's ``key_tags``."""
    late_key = array_min(array_except(map_keys("tags"), "key_tags"))
    rejection_columns = {
        "reason": coalesce("reason", when(late_key.isNotNull(), LATE_TAG)),
        "bad_key": coalesce("bad_key", late_key),
    }
    return (
        points_df.join(frozen_keys_df, TABLE_KEYS, "left")
        .withColumns(rejection_columns)
        .select(*points_df.columns)
    )


def abandon_after_failure(points_df: DataFrame) -> DataFrame:
    """Mark all points after the first failure in their resource entry as abandoned.

    An entry belongs to a single input row, which bounds the size of each window partition.
    """
    position = struct("arrival.metric_pos", "arrival.point_pos")
    entry_window = Window.partitionBy("arrival.request_id", "arrival.resource_pos")
    first_failure = F.min(when(col("reason").isNotNull(), position)).over(entry_window)
    rejection_columns = {
        "reason": when(col("_after"), ABANDONED).otherwise(col("reason")),
        "bad_key": when(col("_after"), None).otherwise(col("bad_key")),
    }
    return (
        points_df.withColumn("_after", position > first_failure)
        .withColumns(rejection_columns)
        .drop("_after")
    )
