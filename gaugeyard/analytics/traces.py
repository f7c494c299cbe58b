"""Span reports: operation metrics, the service call graph and trace structure."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    try_divide,
    unix_micros,
    when,
)

from gaugeyard.functions.columns import coalesce_zero
from gaugeyard.functions.numbers import is_finite
from gaugeyard.functions.times import MINUTE, hour_start
from gaugeyard.operators.ancestry import with_ancestry
from gaugeyard.operators.flatten import HOST_KEY
from gaugeyard.operators.ordered import asof_join
from gaugeyard.operators.ranks import exact_percentiles
from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.routing import DATABASE_PREFIX
from gaugeyard.operators.series import count_aggregate
from gaugeyard.operators.spans import SPAN_KEYS, enrich_spans, deduplicate_spans

# Inclusive lower bounds of the 'medium' and 'high' CPU load bands.
MEDIUM_LOAD, HIGH_LOAD = 0.3, 0.7


def compute_operation_metrics(df: DataFrame) -> DataFrame:
    """Compute calls, errors, and mean and exact p95 duration per service, operation and hour."""
    timestamped_spans = df.where(col("ts").isNotNull())
    spans = deduplicate_spans(
        timestamped_spans, "service", "span_name", "ts", "is_error", "duration_us"
    ).select("service", "span_name", hour_start("ts"), "is_error", "duration_us")
    group_keys = ["service", "span_name", "hour_start"]
    return exact_percentiles(
        materialize(spans),
        group_keys,
        "duration_us",
        {"p95_us": 95},
        n_spans=count_aggregate(),
        n_errors=count_aggregate(col("is_error")),
        total_us=(F.sum, col("duration_us").cast("double")),
    ).select(
        *group_keys,
        "n_spans",
        "n_errors",
        col("n_values").alias("n_timed"),
        try_divide("total_us", "n_values").alias("avg_us"),
        "p95_us",
    )


def build_call_graph(df: DataFrame) -> DataFrame:
    """Aggregate calls between different services by joining child spans to their parents.

    Children are pre-aggregated by parent and service, so a high-fan-out parent causes no join skew.
    """
    spans = deduplicate_spans(
        df, "parent_span_id", "service", "is_error", "duration_us"
    )
    children = (
        spans.where(col("parent_span_id").isNotNull())
        .groupBy("trace_id", _parent_join_key(), col("service").alias("callee"))
        .agg(*_span_aggregates())
    )
    parents = deduplicate_spans(df, "service").withColumnRenamed("service", "caller")
    return (
        children.join(parents, SPAN_KEYS)
        .where(col("caller") != col("callee"))
        .groupBy("caller", "callee")
        .agg(
            F.sum("n_spans").alias("n_calls"),
            F.sum("n_errors").alias("n_errors"),
            count_distinct("trace_id").alias("n_traces"),
            _mean_duration(),
        )
    )


def compute_latency_by_host_load(
    df: DataFrame, load_points: DataFrame, max_age: timedelta = 30 * MINUTE
) -> DataFrame:
    """Compute span errors and mean duration by service and the host's last reported load band.

    ``load_points`` holds the points of a utilisation metric. Spans are pre-aggregated by service,
    host and start time, so each group is joined once.
    """
    group_keys = ["service", "host", "ts"]
    span_stats = (
        deduplicate_spans(df, *group_keys, "is_error", "duration_us")
        .groupBy(*group_keys)
        .agg(*_span_aggregates())
    )
    has_join_keys = col("ts").isNotNull() & (col("host") != "")
    host_loads = (
        load_points.withColumn("host", col("tags")[HOST_KEY])
        .where(is_finite("val") & (col("host") != ""))
        .groupBy("db", "host", "ts")
        .agg(F.max("val").alias("val"))
    )
    joinable_stats = span_stats.where(has_join_keys).withColumn(
        "db", concat(lit(DATABASE_PREFIX), "service")
    )
    load = col("match.val")
    load_band = (
        when(load >= HIGH_LOAD, "high")
        .when(load >= MEDIUM_LOAD, "medium")
        .when(load.isNotNull(), "low")
        .otherwise("unknown")
    )
    return (
        asof_join(joinable_stats, host_loads, ["db", "host"], max_age)
        .unionByName(span_stats.where(~has_join_keys), allowMissingColumns=True)
        .groupBy("service", load_band.alias("load_band"))
        .agg(
            F.sum("n_spans").alias("n_spans"),
            F.sum("n_errors").alias("n_errors"),
            _mean_duration(),
        )
    )


def compute_span_depths(df: DataFrame) -> DataFrame:
    """Compute each span's topmost ancestor, depth and link state (rooted, orphaned or looped)."""
    has_cycle = col("top_span_id").isNull()
    link_state = (
        when(has_cycle, "looped").when(col("rooted"), "rooted").otherwise("orphaned")
    )
    depth = when(~has_cycle, col("n_walked") - 1).cast("int")
    return with_ancestry(deduplicate_spans(df, "parent_span_id")).select(
        *SPAN_KEYS, link_state.alias("link_state"), "top_span_id", depth.alias("depth")
    )


def find_critical_paths(df: DataFrame) -> DataFrame:
    """Find each root span's critical path and the span on it with the highest self time.

    Self time is a span's duration minus that of the next span on the path. After keeping only the
    last-finishing child of each parent, a root's path consists of the spans still connected to it.
    """
    timed_spans = enrich_spans(df).where(col("duration_us").isNotNull())
    root_group_key = when(col("parent_span_id").isNull(), col("span_id"))
    latest_first = struct(-unix_micros("end_ts"), "span_id")
    candidates = (
        timed_spans.groupBy("trace_id", "parent_span_id", root_group_key)
        .agg(
            min_by(struct("span_id", "service", "duration_us"), latest_first).alias(
                "last"
            )
        )
        .select("trace_id", "parent_span_id", "last.*")
    )
    successors = candidates.select(
        "trace_id", _parent_join_key(), col("duration_us").alias("next_us")
    )
    self_time_us = greatest(
        col("duration_us") - coalesce_zero("next_us"), lit(0)
    ).alias("own_us")
    path_spans = candidates.join(successors, SPAN_KEYS, "left").select(
        *SPAN_KEYS, "parent_span_id", "service", self_time_us
    )
    slowest = F.max(struct("own_us", -col("n_walked"), "span_id", "service"))
    return (
        with_ancestry(path_spans)
        .where("rooted")
        .groupBy("trace_id", col("top_span_id").alias("root_span_id"))
        .agg(
            count("*").cast("int").alias("n_path_spans"),
            max_by("span_id", "n_walked").alias("leaf_span_id"),
            *(
                slowest[name].alias(f"slowest_{name}")
                for name in ("span_id", "service", "own_us")
            ),
        )
    )


def find_error_origins(df: DataFrame) -> DataFrame:
    """Find the operations where errors originate and how far they propagate up the call chain.

    An origin is an error span with no error child. Its chain follows consecutive error ancestors.
    """
    spans = deduplicate_spans(df, "parent_span_id", "service", "span_name", "is_error")
    errors = spans.where("is_error")
    parents_of_errors = errors.select("trace_id", _parent_join_key()).distinct()
    origins = with_ancestry(errors, gather="service").join(
        parents_of_errors, SPAN_KEYS, "anti"
    )
    is_first_position = col("position") == 0
    return (
        origins.select("*", posexplode("gathered").alias("position", "service_hit"))
        .groupBy("service", "span_name")
        .agg(
            count_if(is_first_position).alias("n_origins"),
            count_if(is_first_position & col("rooted")).alias("n_reached_root"),
            F.max("n_walked").cast("int").alias("max_chain"),
            count_distinct("service_hit").alias("n_services_hit"),
        )
    )


def _span_aggregates() -> list[Column]:
    return [
        count("*").alias("n_spans"),
        count_if("is_error").alias("n_errors"),
        count("duration_us").alias("n_timed"),
        F.sum(col("duration_us").cast("double")).alias("total_us"),
    ]


def _mean_duration() -> Column:
    return try_divide(F.sum("total_us"), F.sum("n_timed")).alias("avg_us")


def _parent_join_key() -> Column:
    return col("parent_span_id").alias("span_id")
