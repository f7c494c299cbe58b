"""Jobs that replay an input table as a stream and query the resulting tables."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    map_filter,
    size,
    when,
)

from gaugeyard.analytics.arrivals import summarize_series
from gaugeyard.files import create_scratch_dir
from gaugeyard.functions.columns import coalesce_empty
from gaugeyard.functions.labels import label
from gaugeyard.functions.numbers import finite_sum
from gaugeyard.functions.times import HOUR, hour_start
from gaugeyard.ingest.ledger import (
    BAD_BODY,
    CLASHES,
    STORED,
    n_with,
    outcomes,
    stored_tables,
)
from gaugeyard.ingest.metrics import LoadOptions
from gaugeyard.ingest.spans import SpanStore
from gaugeyard.operators.routing import TABLE_KEYS
from gaugeyard.operators.span_routing import ID_TAGS, get_rules_for_scope
from gaugeyard.plans.site import NOW
from gaugeyard.plans.upkeep import restored_store
from gaugeyard.sources import schemas
from gaugeyard.sources.tables import Inputs
from gaugeyard.store.catalog import TableOptions
from gaugeyard.store.compaction import summarize_daily_contents
from gaugeyard.store.group import TableGroup
from gaugeyard.store.retention import retention_report
from gaugeyard.store.wide import WideStore
from gaugeyard.streaming import live_tables
from gaugeyard.streaming.feed import Feed
from gaugeyard.streaming.ingest import (
    stream_payloads,
    stream_requests,
    stream_spans,
    get_stream_time,
)
from gaugeyard.streaming.replay import (
    create_replay_feed,
    run_with_restart,
    run_with_stop_in_rewrite,
)
from gaugeyard.streaming.traces import start_traces_stream, read_traces


def metrics_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests into an empty store and summarize each stored series."""
    store = WideStore(spark, create_scratch_dir(spark, "store"))
    stream_requests(store, request_feed(spark, data_dir)).awaitTermination()
    return summarize_series(store.points())


def metrics_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests with a restart and count stored and rejected rows per table and hour."""
    location = create_scratch_dir(spark, "store")
    run_with_restart(
        lambda feed: stream_requests(WideStore(spark, location), feed),
        request_feed(spark, data_dir),
    )
    return (
        outcomes(WideStore(spark, location))
        .groupBy(*TABLE_KEYS, hour_start("ts"))
        .agg(
            n_with(STORED).alias("n_rows"),
            n_with(*CLASHES).alias("n_rejected"),
            finite_sum("stored_val").alias("sum_val"),
        )
    )


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests and list the tables and columns registered during ingestion."""
    location = create_scratch_dir(spark, "store")
    stream_requests(
        WideStore(spark, location), request_feed(spark, data_dir)
    ).awaitTermination()
    return WideStore(spark, location).registry()


def metrics_stream_retention(
    spark: SparkSession, data_dir: str, ttl_hours: int = 6
) -> DataFrame:
    """Stream the requests with TTL expiry and count retained and expired rows per table."""
    store = WideStore(spark, create_scratch_dir(spark, "store"))
    feed = request_feed(spark, data_dir)
    options = LoadOptions(ttl_hours=ttl_hours)
    stream_requests(store, feed, options, expire_every=timedelta(0)).awaitTermination()
    return retention_report(store).select(
        *TABLE_KEYS, "n_kept", "oldest_ts", "n_expired"
    )


def stream_compaction(
    spark: SparkSession, data_dir: str, n_batches: int = 8
) -> DataFrame:
    """Stream and compact the requests, interrupting one compaction, and count rows and files."""
    feed = request_feed(spark, data_dir, n_batches)
    store = run_with_stop_in_rewrite(
        spark,
        create_scratch_dir(spark, "store"),
        lambda target_store: stream_requests(target_store, feed, compacting=True),
    )
    is_closed = (col("day_date") < get_stream_time(store).date()).alias("is_closed")
    summary_columns = "n_rows", "n_series", "sum_val", "n_files"
    return summarize_daily_contents(store).select(
        *TABLE_KEYS, "day_date", is_closed, *summary_columns
    )


def automatic_retention(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count visible and TTL-hidden rows per table at ``now``, +6h and +24h, with no expiry job."""
    metric_store = restored_store(spark, data_dir)
    span_store = SpanStore(spark, create_scratch_dir(spark, "spans"))
    rules = get_rules_for_scope(Inputs(spark, data_dir).span_rules(), "name")
    feed = span_feed(spark, data_dir)
    options = TableOptions(ttl_hours=12)
    stream_spans(
        span_store, feed, rules, options, timedelta(0), clock=lambda: now
    ).awaitTermination()

    def summarize_visibility(store: WideStore, read_at: datetime) -> DataFrame:
        stored_counts = store.table_sizes().select(
            *TABLE_KEYS, col("n_rows").alias("n_held")
        )
        return (
            store.table_sizes(read_at)
            .join(stored_counts, TABLE_KEYS)
            .select(
                lit(read_at).alias("read_at"),
                when(lit(store is metric_store), col("db")).alias("db"),
                col("metric").alias("table_name"),
                col("n_rows").alias("n_shown"),
                "oldest_ts",
                (col("n_held") - col("n_rows")).alias("n_hidden"),
            )
        )

    used_span_tables = [
        t.metric
        for t in span_store.tables.values()
        if t.rows_expired or span_store.segments_of([t])
    ]
    summaries = (
        summarize_visibility(store, now + hours * HOUR)
        for hours in (0, 6, 24)
        for store in (metric_store, span_store)
    )
    is_used = col("db").isNotNull() | col("table_name").isin(used_span_tables)
    return reduce(DataFrame.union, summaries).where(is_used)


def payload_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON payloads with a restart and count invalid bodies and stored rows per hour."""
    location = create_scratch_dir(spark, "store")
    run_with_restart(
        lambda feed: stream_payloads(WideStore(spark, location), feed),
        create_replay_feed(
            Inputs(spark, data_dir).table("metric_payloads", schemas.PAYLOADS),
            "payload_id",
        ),
    )
    return (
        outcomes(WideStore(spark, location))
        .where(col("outcome").isin(STORED, BAD_BODY))
        .groupBy(hour_start("ts"))
        .agg(
            n_with(BAD_BODY).alias("n_bad"),
            n_with(STORED).alias("n_rows"),
            stored_tables().alias("n_tables"),
            finite_sum("stored_val").alias("sum_val"),
        )
    )


def span_stream_export(
    spark: SparkSession, data_dir: str, key_scope: str = "attributes.messaging.system"
) -> DataFrame:
    """Stream the spans to their tables with a restart and count them by table and dimensions."""
    rules = get_rules_for_scope(Inputs(spark, data_dir).span_rules(), key_scope)
    location = create_scratch_dir(spark, "spans")
    run_with_restart(
        lambda feed: stream_spans(SpanStore(spark, location), feed, rules),
        span_feed(spark, data_dir),
    )
    return (
        SpanStore(spark, location)
        .spans()
        .withColumn(
            "dimensions", map_filter("tags", lambda key, _: ~key.isin(*ID_TAGS))
        )
        .groupBy("target_table", label("dimensions").alias("dimensions"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct(
                *(coalesce_empty(col("tags")[key]) for key in ID_TAGS)
            ).alias("n_spans"),
            count_if(size("fields") > 0).alias("n_with_fields"),
        )
    )


def stream_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each table over one-hour sliding windows, counting very late points separately."""
    return live_tables.read_windows(
        _run_points_stream(spark, data_dir, live_tables.update_windows)
    )


def stream_dedup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed points across a restart and return the result."""
    location = create_scratch_dir(spark, "points")
    run_with_restart(
        lambda feed: live_tables.start_points_stream(
            TableGroup(spark, location), feed, live_tables.pass_first_copies
        ),
        request_feed(spark, data_dir),
    )
    return (
        TableGroup(spark, location)
        .read(live_tables.DEDUPLICATED_POINTS)
        .drop("fields", "hour_no")
    )


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series after the stream completes."""
    tables = _run_points_stream(spark, data_dir, live_tables.update_latest_values)
    return live_tables.read_latest_values(tables)


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed points into periods of continuous reporting per host."""
    tables = _run_points_stream(spark, data_dir, live_tables.update_host_sessions)
    return tables.read(live_tables.HOST_SESSIONS).drop("first_day", "last_day")


def stream_trace_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble streamed spans into one summary per trace."""
    tables = TableGroup(spark, create_scratch_dir(spark, "traces"))
    start_traces_stream(tables, span_feed(spark, data_dir)).awaitTermination()
    return read_traces(tables)


def _run_points_stream(
    spark: SparkSession, data_dir: str, update: Callable
) -> TableGroup:
    tables = TableGroup(spark, create_scratch_dir(spark, "live"))
    live_tables.start_points_stream(
        tables, request_feed(spark, data_dir), update
    ).awaitTermination()
    return tables


def request_feed(spark: SparkSession, data_dir: str, n_batches: int = 3) -> Feed:
    """Create a feed that replays the requests in arrival order."""
    requests = Inputs(spark, data_dir).table(
        "metric_requests", schemas.request_schema()
    )
    return create_replay_feed(requests, "request_id", n_batches=n_batches)


def span_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Create a feed of spans ordered by end time, so children usually precede their parents."""
    return create_replay_feed(Inputs(spark, data_dir).spans(), "end_ts", "span_id")
