"""Series cardinality, the impact of each tag on it, and series churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    struct,
)

from gaugeyard.functions.columns import coalesce_zero
from gaugeyard.functions.labels import non_empty_pairs, fingerprint
from gaugeyard.functions.times import HOUR, hour_start, to_micros, micros_between
from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.routing import TABLE_KEYS
from gaugeyard.operators.series import SERIES_ID_COLUMNS, series_id


def compute_tag_cardinality_impact(points: DataFrame) -> DataFrame:
    """Count rows, distinct values and the series left if the tag were dropped, per table and tag.

    The cardinality after dropping a tag is the number of series that never had it, plus the
    number of distinct reduced tag sets that do not match one of those series.
    """
    series = materialize(
        points.groupBy(*TABLE_KEYS, "tags")
        .count()
        .groupBy(*TABLE_KEYS, non_empty_pairs("tags").alias("pairs"))
        .agg(F.sum("count").alias("n_rows"))
    )
    group_keys = [*TABLE_KEYS, "tag_key"]
    tags = series.withColumn("tag", explode("pairs")).withColumn(
        "tag_key", col("tag.key")
    )
    tag_usage = tags.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("tag.value").alias("n_values"),
        count("*").alias("n_with_tag"),
    )
    remaining_tags = array_remove("pairs", col("tag"))
    new_series_counts = (
        tags.select(
            *group_keys, struct(*fingerprint(*TABLE_KEYS, remaining_tags)).alias("id")
        )
        .distinct()
        .join(
            series.select(struct(*fingerprint(*TABLE_KEYS, "pairs")).alias("id")),
            "id",
            "anti",
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("n_new_rests"))
    )
    n_after_drop = col("n_series") - col("n_with_tag") + coalesce_zero("n_new_rests")
    return (
        tag_usage.join(new_series_counts, group_keys, "left")
        .join(series.groupBy(*TABLE_KEYS).agg(count("*").alias("n_series")), TABLE_KEYS)
        .select(
            *group_keys,
            "n_rows",
            "n_values",
            "n_series",
            n_after_drop.alias("n_series_without")
        )
    )


def compute_series_churn(points: DataFrame) -> DataFrame:
    """Count active, new, resumed and ending series per service and hour.

    Points are deduplicated to one row per series and hour before the window is applied.
    """
    series_window = Window.partitionBy(*SERIES_ID_COLUMNS).orderBy("hour_start")
    gap_us = micros_between(lag("hour_start").over(series_window), "hour_start")
    return (
        points.select("db", *series_id(), hour_start("ts"))
        .distinct()
        .withColumns(
            {"pause": gap_us, "next_hour": lead("hour_start").over(series_window)}
        )
        .groupBy("db", "hour_start")
        .agg(
            count("*").alias("n_active"),
            count_if(col("pause").isNull()).alias("n_new"),
            count_if(col("pause") > to_micros(HOUR)).alias("n_resumed"),
            count_if(col("next_hour").isNull()).alias("n_last"),
        )
    )
