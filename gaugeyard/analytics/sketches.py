"""Approximate aggregations that use mergeable sketches to avoid shuffling every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from gaugeyard.functions.labels import non_empty_pairs
from gaugeyard.functions.numbers import is_finite
from gaugeyard.functions.times import utc_date
from gaugeyard.operators.routing import TABLE_KEYS
from gaugeyard.store.group import TableLayout, TableGroup

# 2^14 registers: at most about 16 KB per sketch, for a standard error of 0.8 percent.
REGISTER_BITS = 14
# Quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
# With this many counters, a value's count error is below 0.1 percent of its key's row count.
TRACKED_VALUES = 5000

SERIES_SKETCHES = TableLayout(
    "series_sketches",
    "db string, n_rows bigint, sketch binary, day_date date",
    ("day_date",),
)


def write_series_sketches(tables: TableGroup, points: DataFrame) -> None:
    """Write a HyperLogLog series sketch per service and day, overwriting those day partitions."""
    series_hash = xxhash64(*TABLE_KEYS, non_empty_pairs("tags")).alias("series")
    hashed = points.select("db", utc_date("ts").alias("day_date"), series_hash)
    sketches = hashed.groupBy("db", "day_date").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("series", REGISTER_BITS).alias("sketch"),
    )
    tables.replace_partitions(SERIES_SKETCHES, sketches)


def estimate_series_cardinality(tables: TableGroup) -> DataFrame:
    """Estimate distinct series per service and day, per service and overall from saved sketches."""
    grain = when(grouping("db") == 1, "all").when(grouping("day_date") == 1, "db")
    return (
        tables.read(SERIES_SKETCHES)
        .rollup("db", "day_date")
        .agg(
            grain.otherwise("db_day").alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_series"),
        )
        .select("grain", "db", "day_date", "n_rows", "approx_series")
    )


def estimate_daily_quantiles(points: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate p50, p90 and p99 per table and day."""
    quantiles = percentile_approx("val", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        points.where(is_finite("val"))
        .groupBy(*TABLE_KEYS, utc_date("ts").alias("day_date"))
        .agg(
            count("*").alias("n_values"),
            F.min("val").alias("min_val"),
            F.max("val").alias("max_val"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        )
    )


def find_frequent_tag_values(points: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find tag values estimated to occur in at least ``min_share`` of the rows with that tag.

    Each task keeps one frequent-items sketch per key, so the many rare values are not shuffled.
    """
    top_k = lit(min(int(1 / min_share) + 1, TRACKED_VALUES))
    top_values = call_function(
        "approx_top_k", col("tag_value"), top_k, lit(TRACKED_VALUES)
    )
    return (
        points.select(explode("tags").alias("tag_key", "tag_value"))
        .where(col("tag_value") != "")
        .groupBy("tag_key")
        .agg(top_values.alias("top"), count("*").alias("n_key_rows"))
        .select(
            "tag_key", inline("top").alias("tag_value", "approx_rows"), "n_key_rows"
        )
        .where(col("approx_rows") >= min_share * col("n_key_rows"))
    )
