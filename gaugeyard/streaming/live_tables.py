"""Tables maintained incrementally from a stream of requests.

Points can arrive arbitrarily late, so no watermark could safely evict state. The output table
therefore serves as the state, partitioned so that a batch reads only the partitions it can affect.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeyard.functions.columns import hash_prefixed_keys, coalesce_empty
from gaugeyard.functions.labels import as_label
from gaugeyard.functions.numbers import is_finite
from gaugeyard.functions.times import (
    HOUR,
    MINUTE,
    utc_date,
    to_micros,
    micros_between,
    period_index,
)
from gaugeyard.operators.bounded import collect_metadata
from gaugeyard.operators.flatten import ARRIVAL_TYPE, HOST_KEY
from gaugeyard.operators.reuse import cached
from gaugeyard.operators.routing import SERIES_KEYS, TABLE_KEYS, get_accepted_points
from gaugeyard.operators.series import aggregate_by_series
from gaugeyard.sources.schemas import request_schema
from gaugeyard.store.group import TableLayout, Segment, TableGroup
from gaugeyard.store.upsert import append_and_compact, upsert_in_place
from gaugeyard.streaming.feed import Feed

WINDOWS = TableLayout(
    "windows",
    """db string, metric string, window_start timestamp, n_values bigint, sum_val double,
       max_val double, n_late bigint, day date""",
    partition_by=("day",),
)
LATE_POINTS = TableLayout(
    "late_points",
    """db string, metric string, tags map<string,string>, fields map<string,string>,
       point_ts timestamp, received_at timestamp, val double, request_id bigint, day date""",
    partition_by=("day",),
)
DEDUPLICATED_POINTS = TableLayout(
    "passed_points",
    """db string, metric string, tags string, point_ts timestamp, val double, request_id bigint,
       fields string, hour_no bigint""",
    partition_by=("hour_no",),
)
LATEST_VALUES = TableLayout(
    "latest_values",
    f"""db string, metric string, tags string,
        latest struct<point_ts timestamp, arrival {ARRIVAL_TYPE}, val double, fields string>,
        level int""",
    partition_by=("level",),
)
HOST_SESSIONS = TableLayout(
    "host_sessions",
    """db string, host string, first_ts timestamp, last_ts timestamp, n_points bigint,
       first_day date, last_day date""",
    partition_by=("first_day", "last_day"),
)


def start_points_stream(
    tables: TableGroup, feed: Feed, update_fn: Callable[[TableGroup, DataFrame], None]
) -> StreamingQuery:
    """Call ``update_fn``, such as ``update_windows``, with the accepted points of each batch."""
    points = get_accepted_points(feed.read(tables.spark, request_schema())).select(
        *SERIES_KEYS,
        "fields",
        "val",
        "point_ts",
        "received_at",
        "request_id",
        "arrival",
    )
    return feed.start(points, tables, lambda batch_df: update_fn(tables, batch_df))


def update_windows(
    tables: TableGroup,
    points: DataFrame,
    length: str = "1 hour",
    slide: str = "15 minutes",
    late_after: timedelta = 2 * HOUR,
) -> None:
    """Aggregate points into sliding event-time windows.

    Points delayed by more than ``late_after`` are counted as late and written to ``LATE_POINTS``.
    """
    is_late = micros_between("point_ts", "received_at") > to_micros(late_after)
    on_time_val = when(~is_late, col("val"))
    window_start = window("point_ts", length, slide)["start"].alias("window_start")
    valid_df = points.where(col("point_ts").isNotNull() & is_finite("val")).withColumns(
        {"day": utc_date("received_at"), "tags": when(is_late, col("tags"))}
    )
    with tables.transaction(), cached(
        valid_df.select(*LATE_POINTS.schema.names)
    ) as batch_df:
        tables.append(LATE_POINTS, batch_df.where(is_late))
        windows_df = (
            batch_df.groupBy(*TABLE_KEYS, window_start)
            .agg(
                count(on_time_val).alias("n_values"),
                F.sum(on_time_val).alias("sum_val"),
                F.max(on_time_val).alias("max_val"),
                count_if(is_late).alias("n_late"),
            )
            .withColumn("day", utc_date("window_start"))
        )
        merge_fns = dict(n_values=F.sum, sum_val=F.sum, max_val=F.max, n_late=F.sum)
        upsert_in_place(
            tables, WINDOWS, windows_df, [*TABLE_KEYS, "window_start"], **merge_fns
        )


def read_windows(tables: TableGroup) -> DataFrame:
    """Return the current statistics for each table and window."""
    avg_val = try_divide("sum_val", "n_values").alias("avg_val")
    return tables.read(WINDOWS).select(
        *TABLE_KEYS, "window_start", "n_values", avg_val, "max_val", "n_late"
    )


def pass_first_copies(tables: TableGroup, points: DataFrame) -> None:
    """Deduplicate points by series, event time and value, appending only first occurrences.

    Points without a timestamp are always kept. Duplicates share an event time, so only the hour
    partitions present in the batch are scanned, regardless of history size. The anti join uses the
    same keys as the aggregation, so the batch is shuffled only once.
    """
    dedup_keys = [*SERIES_KEYS, "point_ts", "hour_no", "copy_key"]
    hour_index = period_index(coalesce("point_ts", "received_at"), HOUR)
    # A double join key forces another shuffle. The string is lossless; adding 0 normalizes -0.0.
    val_str = (col("val") + 0.0).cast("string")
    arrival_str = col("arrival").cast("string")
    dedup_value = when(col("point_ts").isNull(), arrival_str).otherwise(val_str)
    deduplicated_df = (
        points.withColumns({"tags": as_label("tags"), "fields": as_label("fields")})
        .withColumns({"hour_no": hour_index, "copy_key": dedup_value})
        .groupBy(*dedup_keys)
        .agg(min_by(struct("val", "request_id", "fields"), "arrival").alias("first"))
        .select(*dedup_keys, "first.*")
    )
    if not tables.segments(DEDUPLICATED_POINTS):
        tables.append(DEDUPLICATED_POINTS, deduplicated_df)
        return
    with cached(deduplicated_df) as batch_df:
        existing_df = tables.read(
            DEDUPLICATED_POINTS, tables.segments_like(DEDUPLICATED_POINTS, batch_df)
        )
        # Null join keys never match, so the anti join keeps points without a timestamp.
        new_df = batch_df.join(
            existing_df.withColumn("copy_key", val_str), dedup_keys, "anti"
        )
        tables.append(DEDUPLICATED_POINTS, new_df)


def update_latest_values(tables: TableGroup, points: DataFrame) -> None:
    """Keep each series' latest point by event time, so late points never overwrite newer ones."""
    point_ts = coalesce("point_ts", "received_at").alias("point_ts")
    latest = struct(point_ts, "arrival", "val", as_label("fields"))
    append_and_compact(
        tables,
        LATEST_VALUES,
        aggregate_by_series(points, latest=(F.max, latest)),
        _get_latest_per_series,
    )


def read_latest_values(tables: TableGroup) -> DataFrame:
    """Return the latest value of each series."""
    return _get_latest_per_series(tables.read(LATEST_VALUES)).select(
        *SERIES_KEYS,
        "latest.point_ts",
        "latest.val",
        "latest.fields",
        "latest.arrival.request_id",
    )


def update_host_sessions(
    tables: TableGroup, points: DataFrame, gap: timedelta = 40 * MINUTE
) -> None:
    """Create, extend and merge host sessions, which end after ``gap`` or more of inactivity.

    Points in the same ``gap``-sized time bucket always share a session, so they are pre-aggregated
    to one row before the window functions run. Only sessions that overlap a day within ``gap`` of
    the points are read, and only files that contain one of their hosts are rewritten.
    """
    host = coalesce_empty(col("tags")[HOST_KEY]).alias("host")
    intervals_df = (
        points.where(col("point_ts").isNotNull())
        .groupBy("db", host, period_index("point_ts", gap).alias("period_no"))
        .agg(
            F.min("point_ts").alias("first_ts"),
            F.max("point_ts").alias("last_ts"),
            count("*").alias("n_points"),
        )
        .drop("period_no")
    )
    with cached(intervals_df) as batch_df:
        hosts_df = batch_df.select("db", "host").distinct()
        affected_segments = tables.segments_holding(
            HOST_SESSIONS, hosts_df, _find_segments_within_gap(tables, batch_df, gap)
        )
        combined_df = (
            tables.read(HOST_SESSIONS, affected_segments)
            .select(*batch_df.columns)
            .union(batch_df)
        )
        partition_cols = {
            "first_day": utc_date("first_ts"),
            "last_day": utc_date("last_ts"),
        }
        tables.replace(
            HOST_SESSIONS,
            affected_segments,
            _merge_sessions(combined_df, gap).withColumns(partition_cols),
        )


def _get_latest_per_series(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*hash_prefixed_keys(*SERIES_KEYS)).agg(
        F.max("latest").alias("latest")
    )


def _find_segments_within_gap(
    tables: TableGroup, intervals_df: DataFrame, gap: timedelta
) -> list[Segment]:
    def date_with_offset(ts_col: str, offset: timedelta) -> Column:
        return utc_date(timestamp_micros(unix_micros(ts_col) + to_micros(offset)))

    candidate_day = explode(
        sequence(date_with_offset("first_ts", -gap), date_with_offset("last_ts", gap))
    )
    days = [
        day
        for (day,) in collect_metadata(
            intervals_df.select(candidate_day).distinct(), "days"
        )
    ]
    return [
        segment
        for segment in tables.segments(HOST_SESSIONS)
        if any(
            segment.day("first_day") <= day <= segment.day("last_day") for day in days
        )
    ]


def _merge_sessions(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    host_window = Window.partitionBy("db", "host").orderBy("first_ts")
    prev_max_ts = F.max("last_ts").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_pause", micros_between(prev_max_ts, "first_ts") >= to_micros(gap)
        )
        .withColumn("session_no", count_if("after_pause").over(host_window))
        .groupBy("db", "host", "session_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_points").alias("n_points"),
        )
    )
