"""Ingestion reports: volume, write lag, duplicate requests and conflicting metric definitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    sha2,
    size,
    struct,
    to_json,
    unhex,
)

from gaugeyard.functions.numbers import finite_or_null, is_finite
from gaugeyard.functions.times import MINUTE, hour_start, to_micros, micros_between
from gaugeyard.operators.ordered import with_running_aggregates
from gaugeyard.operators.ranks import exact_percentiles
from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.routing import TABLE_KEYS, get_accepted_points
from gaugeyard.operators.series import count_aggregate, aggregate_by_series


def summarize_tables(points: DataFrame) -> DataFrame:
    """Count each table's rows, series and non-finite values, and sum its finite values."""
    series_stats = aggregate_by_series(
        points,
        n_rows=count_aggregate(),
        total=(F.sum, finite_or_null("val")),
        n_finite=count_aggregate(is_finite("val")),
    )
    return series_stats.groupBy(*TABLE_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_series"),
        coalesce(F.sum("total"), lit(0.0)).alias("sum_val"),
        F.sum(col("n_rows") - col("n_finite")).alias("n_not_finite"),
    )


def summarize_series(points: DataFrame) -> DataFrame:
    """Return the row count, first and last ``ts``, and sum of finite values for each series."""
    return aggregate_by_series(
        points,
        n_rows=count_aggregate(),
        first_ts=(F.min, "ts"),
        last_ts=(F.max, "ts"),
        sum_val=(F.sum, coalesce(finite_or_null("val"), lit(0.0))),
    )


def find_definition_conflicts(requests: DataFrame) -> DataFrame:
    """List the (kind, unit) definitions of tables that mix several in one value column."""
    definitions = (
        get_accepted_points(requests)
        .groupBy(*TABLE_KEYS, "kind", "unit")
        .agg(
            count("*").alias("n_points"), F.min("request_id").alias("first_request_id")
        )
    )
    table_window = Window.partitionBy(*TABLE_KEYS)
    rank_window = table_window.orderBy(desc("n_points"), "kind", "unit")
    return (
        definitions.withColumns(
            {
                "n_definitions": count("*").over(table_window),
                "share": col("n_points") / F.sum("n_points").over(table_window),
                "is_main": row_number().over(rank_window) == 1,
            }
        )
        .where(col("n_definitions") > 1)
        .select(
            *TABLE_KEYS,
            "kind",
            "unit",
            "n_points",
            "share",
            "first_request_id",
            "is_main"
        )
    )


def find_duplicate_requests(requests: DataFrame) -> DataFrame:
    """Match each duplicate request to the first request with an identical payload.

    Requests are compared by SHA-256 digest to avoid grouping on full payloads.
    """
    digest = unhex(sha2(to_json("resource_metrics"), 256)).alias("digest")
    non_empty_requests = requests.where(size("resource_metrics") > 0)
    numbered = with_running_aggregates(
        materialize(non_empty_requests.select(digest, "request_id", "received_at")),
        ["digest"],
        "request_id",
        place=count_aggregate(),
        original=(F.min, struct("request_id", "received_at")),
    )
    return numbered.where(col("place") > 1).select(
        "request_id",
        col("original.request_id").alias("original_id"),
        (col("place") - 1).alias("copy_no"),
        micros_between("original.received_at", "received_at").alias("delay_us"),
    )


def compute_write_lag(
    requests: DataFrame, late_threshold: timedelta = 15 * MINUTE
) -> DataFrame:
    """Summarize the lag between event time and write time per service and hour."""
    lags = materialize(
        get_accepted_points(requests).select(
            "db",
            hour_start("received_at"),
            micros_between("point_ts", "received_at").alias("lag"),
        )
    )
    lag = col("lag")
    counts = {
        "n_points": count_aggregate(),
        "n_untimed": count_aggregate(lag.isNull()),
        "n_early": count_aggregate(lag < 0),
        "n_late": count_aggregate(lag > to_micros(late_threshold)),
    }
    group_keys = ["db", "hour_start"]
    percentiles = {"p50_us": 50, "p99_us": 99}
    report = exact_percentiles(
        lags, group_keys, "lag", percentiles, max_us=(F.max, lag), **counts
    )
    return report.select(*group_keys, *counts, *percentiles, "max_us")
