"""Audit the points that are dropped or rejected during a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from gaugeyard.functions.columns import bind, flatten_arrays, coalesce_empty
from gaugeyard.functions.times import hour_start
from gaugeyard.operators.flatten import (
    extract_point_field,
    require_service,
    unnest_entries,
)
from gaugeyard.operators.routing import classify_points
from gaugeyard.store.group import TableLayout, TableGroup

REJECTS = TableLayout(
    "rejects",
    """request_id bigint, resource_pos int, metric_pos int, point_pos int, service string,
       metric string, reason string, bad_key string, received_at timestamp, point_ts timestamp,
       val double, resource_attrs map<string,string>, point_attrs map<string,string>,
       metadata map<string,string>""",
    partition_by=("reason",),
)


def record_rejects(tables: TableGroup, requests: DataFrame) -> None:
    """Append every dropped or rejected point to the rejects table, along with the reason."""
    tables.append(REJECTS, classify_points(requests).where(col("reason").isNotNull()))


def reconcile_point_counts(requests: DataFrame) -> DataFrame:
    """Count requests, entries and points per sender and hour, with points broken down by outcome.

    All counts are computed in a single pass: empty requests and entries keep a row, and each
    request and entry is counted on its first row.
    """

    def is_first(position_col: str) -> Column:
        return coalesce(col(position_col) == 0, lit(True))

    is_entry_start = is_first("metric_pos") & is_first("point_pos")
    is_point = col("point_pos").isNotNull()
    reason = col("reason")
    return (
        classify_points(requests, keep_empty=True)
        .groupBy("sender", hour_start("received_at"))
        .agg(
            count_if(is_entry_start & is_first("resource_pos")).alias("n_requests"),
            count_if(is_entry_start & col("resource_pos").isNotNull()).alias(
                "n_entries"
            ),
            count_if(is_point).alias("n_points"),
            count_if(is_point & (reason == "shadowed")).alias("n_shadowed"),
            count_if(is_point & (reason == "no_service")).alias("n_no_service"),
            count_if(is_point & ~reason.isin("shadowed", "no_service")).alias(
                "n_rejected"
            ),
            count_if(is_point & reason.isNull()).alias("n_stored"),
        )
    )


def find_shadowed_metrics(requests: DataFrame) -> DataFrame:
    """Report metrics shadowed by an earlier one of the same name, with the scopes of both.

    Only the first metric with a given name in an entry is kept. ``n_total_losses`` counts the
    shadowed metrics that have points while the kept metric has none.
    """

    def summarize_metrics(scope: Column) -> Column:
        return transform(
            scope["metrics"],
            lambda metric: struct(
                coalesce_empty(metric["name"]).alias("metric"),
                coalesce_empty(scope["scope"]["name"]).alias("scope"),
                size(extract_point_field(metric, "time_unix_nano")).alias("n_points"),
            ),
        )

    def find_shadowed_pairs(metrics: Column) -> Column:
        def pair_if_shadowed(candidate: Column, i: Column) -> Column:
            first_index = (
                array_position(metrics["metric"], candidate["metric"]) - 1
            ).cast("int")
            return when(
                first_index < i,
                struct(metrics[first_index].alias("kept"), candidate.alias("lost")),
            )

        return array_compact(transform(metrics, pair_if_shadowed))

    pairs = bind(
        flatten_arrays(transform("scopes", summarize_metrics)), find_shadowed_pairs
    )
    is_total_loss = (col("lost.n_points") > 0) & (col("kept.n_points") == 0)
    return (
        require_service(unnest_entries(requests))
        .select("service", inline(pairs))
        .groupBy(
            "service",
            "lost.metric",
            col("kept.scope").alias("kept_scope"),
            col("lost.scope").alias("lost_scope"),
        )
        .agg(
            count("*").alias("n_metrics"),
            F.sum("lost.n_points").alias("n_points"),
            count_if(is_total_loss).alias("n_total_losses"),
        )
    )
