"""Aggregate late, duplicate and out-of-order spans into one summary per trace."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    count,
    lit,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeyard.functions.columns import coalesce_zero
from gaugeyard.functions.times import partition_hour
from gaugeyard.operators.bounded import broadcast_if_small, collect_metadata
from gaugeyard.operators.reuse import cached
from gaugeyard.operators.spans import SPAN_KEYS, deduplicate_spans
from gaugeyard.sources import schemas
from gaugeyard.store.group import TableLayout, Segment, TableGroup
from gaugeyard.store.upsert import append_and_compact
from gaugeyard.streaming.feed import Feed

SEEN_SPANS = TableLayout(
    "seen_spans",
    """trace_id string, span_id string, parent_span_id string, service string, is_error boolean,
       ts timestamp, end_ts timestamp, hour_no bigint""",
    partition_by=("hour_no",),
)
PENDING_PARENTS = TableLayout(
    "awaited_parents",
    "trace_id string, span_id string, n_orphans bigint, hour_no bigint",
    partition_by=("hour_no",),
)
TRACES = TableLayout(
    "traces",
    """trace_id string, n_spans bigint, n_errors bigint, n_roots bigint, services array<string>,
       start_ts timestamp, end_ts timestamp, level int""",
    partition_by=("level",),
)
_COUNT_COLUMNS = ("n_spans", "n_errors", "n_roots")


def start_traces_stream(tables: TableGroup, feed: Feed) -> StreamingQuery:
    """Start a streaming query that updates the trace summaries as spans arrive."""
    spans = feed.read(tables.spark, schemas.SPANS)
    return feed.start(spans, tables, partial(update_traces, tables))


def update_traces(tables: TableGroup, rows: DataFrame) -> None:
    """Deduplicate a micro-batch of spans and add the new ones to their trace summaries.

    A batch reads only the hourly partitions in which its spans start and the adjacent ones. It
    appends partial summaries, which are compacted periodically. If a span's parent is not in the
    same or the previous hour, the parent ID is recorded as pending until that span arrives.
    """
    spans = deduplicate_spans(
        rows, "parent_span_id", "service", "is_error", "ts", "end_ts"
    )
    with tables.transaction(), cached(
        spans.withColumn("hour_no", partition_hour("ts"))
    ) as batch:
        hours = {
            hour
            for (hour,) in collect_metadata(batch.select("hour_no").distinct(), "hours")
        }

        def get_segments(layout: TableLayout, *hour_offsets: int) -> list[Segment]:
            target_hours = {
                str(hour + offset) for hour in hours for offset in hour_offsets
            }
            return [
                s
                for s in tables.segments(layout)
                if s.values["hour_no"] in target_hours
            ]

        unseen_spans = batch.join(
            tables.read(SEEN_SPANS, get_segments(SEEN_SPANS, 0)), SPAN_KEYS, "anti"
        )
        new_spans = tables.read(SEEN_SPANS, tables.append(SEEN_SPANS, unseen_spans))
        _remove_pending_parents(tables, new_spans, get_segments(PENDING_PARENTS, 0, 1))
        recent_spans = tables.read(SEEN_SPANS, get_segments(SEEN_SPANS, -1, 0))
        tables.append(
            PENDING_PARENTS,
            _count_parent_references(new_spans).join(recent_spans, SPAN_KEYS, "anti"),
        )

        max_level = max(
            (int(s.values["level"]) for s in tables.segments(TRACES)), default=0
        )
        if (
            append_and_compact(
                tables,
                TRACES,
                _merge_summaries(_to_partial_summaries(new_spans)),
                _merge_summaries,
            )
            > max_level
        ):
            # The history has grown eightfold, which amortises one scan of all hourly partitions.
            _remove_pending_parents(tables, _find_arrived_parents(tables))


def read_traces(tables: TableGroup) -> DataFrame:
    """Return the current summary of each trace. A complete trace has one root and no orphan spans.

    Pending parents are looked up across all hourly partitions, so the orphan count is exact.
    """
    missing_parents = tables.read(PENDING_PARENTS).join(
        _find_arrived_parents(tables), SPAN_KEYS, "anti"
    )
    orphan_counts = missing_parents.groupBy("trace_id").agg(
        F.sum("n_orphans").alias("n_orphans")
    )
    return (
        _merge_summaries(tables.read(TRACES))
        .join(orphan_counts, "trace_id", "left")
        .select(
            "trace_id",
            *_COUNT_COLUMNS,
            coalesce_zero("n_orphans").alias("n_orphans"),
            size("services").cast("bigint").alias("n_services"),
            "start_ts",
            "end_ts",
            ((col("n_roots") == 1) & col("n_orphans").isNull()).alias("is_complete"),
        )
    )


def _count_parent_references(spans: DataFrame) -> DataFrame:
    return (
        spans.where(col("parent_span_id").isNotNull())
        .groupBy("trace_id", col("parent_span_id").alias("span_id"), "hour_no")
        .agg(count("*").alias("n_orphans"))
    )


def _find_arrived_parents(tables: TableGroup) -> DataFrame:
    pending_keys = broadcast_if_small(tables.read(PENDING_PARENTS).select(*SPAN_KEYS))
    return tables.read(SEEN_SPANS).join(pending_keys, SPAN_KEYS, "semi")


def _remove_pending_parents(
    tables: TableGroup,
    arrived_spans: DataFrame,
    candidate_segments: list[Segment] | None = None,
) -> None:
    if affected_segments := tables.segments_holding(
        PENDING_PARENTS, arrived_spans.select(*SPAN_KEYS), candidate_segments
    ):
        still_pending = tables.read(PENDING_PARENTS, affected_segments).join(
            arrived_spans, SPAN_KEYS, "anti"
        )
        tables.replace(PENDING_PARENTS, affected_segments, still_pending)


def _to_partial_summaries(spans: DataFrame) -> DataFrame:
    return spans.select(
        "trace_id",
        lit(1).alias("n_spans"),
        col("is_error").cast("int").alias("n_errors"),
        col("parent_span_id").isNull().cast("int").alias("n_roots"),
        array_remove(array("service"), "").alias("services"),
        col("ts").alias("start_ts"),
        "end_ts",
    )


def _merge_summaries(parts: DataFrame) -> DataFrame:
    is_first_position = coalesce_zero("position") == 0
    return (
        parts.select("*", posexplode_outer("services").alias("position", "service"))
        .groupBy("trace_id")
        .agg(
            *(
                coalesce_zero(F.sum(when(is_first_position, col(name)))).alias(name)
                for name in _COUNT_COLUMNS
            ),
            collect_set("service").alias("services"),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
        )
    )
