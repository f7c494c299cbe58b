"""Tests for streaming: micro-batch boundaries, restarts and late data."""

import math
import re
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from gaugeyard.functions.times import MINUTE
from gaugeyard.ingest.metrics import DEAD_LETTERS, LoadOptions
from gaugeyard.ingest.quarantine import QUARANTINE
from gaugeyard.ingest.spans import SpanStore
from gaugeyard.operators.routing import get_accepted_points
from gaugeyard.operators.span_routing import SpanRules
from gaugeyard.plans.sql import statement
from gaugeyard.plans.streams import stream_compaction
from gaugeyard.sources.schemas import SPANS
from gaugeyard.store.compaction import compact
from gaugeyard.store.upsert import COMPACTION_WRITE_THRESHOLD
from gaugeyard.store.wide import WIDE, WideStore
from gaugeyard.streaming import live_tables
from gaugeyard.streaming.feed import Feed
from gaugeyard.streaming.ingest import stream_lines, stream_requests, stream_spans
from gaugeyard.streaming.replay import (
    create_replay_feed,
    run_with_restart,
    run_with_stop_in_rewrite,
)
from gaugeyard.streaming.traces import (
    PENDING_PARENTS,
    TRACES,
    read_traces,
    update_traces,
)
from tests.builders import (
    REQUEST_SCHEMA,
    at,
    build_json_payload,
    list_parquet_files,
    build_resource_metrics,
    create_dataframe,
    build_gauge,
    point,
    build_request,
    requests,
    write_parquet,
)
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows


def create_points_batch(*data_points: dict, request_id: int = 1, minute: int = 0):
    return get_accepted_points(
        requests(
            build_request(
                request_id,
                build_resource_metrics(build_gauge("m", *data_points)),
                minute=minute,
            )
        )
    )


@pytest.mark.parametrize("n_rows", [3, 4, 100])
def test_replay_delivers_all_rows_in_order_in_at_least_three_batches(
    spark, tables, n_rows
):
    batches = []
    feed = create_replay_feed(spark.range(n_rows).repartition(2), "id")
    stream_df = feed.read(spark, "id bigint")
    feed.start(
        stream_df, tables, lambda batch_df: batches.append(sorted(batch_df.collect()))
    ).awaitTermination()
    assert len(batches) >= 3
    assert [row.id for batch in batches for row in batch] == list(range(n_rows))


@pytest.mark.parametrize("stop_after", [0, 2])
def test_batch_written_but_not_checkpointed_is_not_duplicated(
    spark, tmp_path, stop_after
):
    request_rows = [
        build_request(
            i, build_resource_metrics(build_gauge("m", point(i), point(i, {"ts": "x"})))
        )
        for i in range(3)
    ]
    queries = []

    def start_query(feed: Feed):
        queries.append(stream_requests(WideStore(spark, str(tmp_path)), feed))
        return queries[-1]

    run_with_restart(
        start_query,
        create_replay_feed(requests(*request_rows), "request_id"),
        stop_after,
    )
    assert queries[1].recentProgress[0].batchId == stop_after
    store = WideStore(spark, str(tmp_path))
    for stored_df in (store.points(), store.read(QUARANTINE)):
        assert_rows_equal(stored_df.select("val"), [(0.0,), (1.0,), (2.0,)])


def test_run_with_restart_propagates_unexpected_failures(spark, tables):
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_with_restart(
            lambda feed: feed.start(
                feed.read(spark, "id bigint"), tables, lambda batch_df: 1 / 0
            ),
            create_replay_feed(spark.range(9), "id"),
        )


def test_stream_with_new_checkpoint_is_not_treated_as_retry(store, tmp_path):
    write_parquet(
        tmp_path / "in/a.parquet",
        [build_request(1, build_resource_metrics(build_gauge("m", point(1))))],
        REQUEST_SCHEMA,
    )
    for checkpoint in ("one", "two"):
        feed = Feed(str(tmp_path / "in"), str(tmp_path / checkpoint))
        stream_requests(store, feed).awaitTermination()
    assert store.points().count() == 2


def test_stream_with_trigger_interval_keeps_ingesting_new_files(store, tmp_path):
    (tmp_path / "in").mkdir()
    feed = Feed(
        str(tmp_path / "in"), str(tmp_path / "checkpoint"), interval="200 milliseconds"
    )
    query = stream_requests(store, feed)
    try:
        for i in (1, 2):
            write_parquet(
                tmp_path / "draft",
                [build_request(i, build_resource_metrics(build_gauge("m", point(i))))],
                REQUEST_SCHEMA,
            )
            (tmp_path / "draft").rename(tmp_path / f"in/{i}.parquet")
            query.processAllAvailable()
            assert store.points().count() == i
    finally:
        query.stop()


def test_running_stream_can_compact_between_batches(store):
    requests_df = requests(
        *(
            build_request(i, build_resource_metrics(build_gauge("m", point(i))))
            for i in range(3)
        )
    )
    feed = replace(
        create_replay_feed(requests_df, "request_id"),
        after_batch=lambda _: compact(store, date.max),
    )
    stream_requests(store, feed).awaitTermination()
    assert_rows_equal(store.points().select("val"), [(0.0,), (1.0,), (2.0,)])
    assert len(list_parquet_files(store.location)) == 1


def test_expiry_clock_advances_on_empty_requests_and_survives_restart(spark, tmp_path):
    feed = Feed(str(tmp_path / "in"), str(tmp_path / "checkpoint"))
    steps = [
        (build_request(1, build_resource_metrics(build_gauge("quiet", point(1)))), 1),
        (build_request(2, minute=61), 0),
        (
            build_request(
                3, build_resource_metrics(build_gauge("late", point(1))), minute=0
            ),
            0,
        ),
        (
            build_request(
                4, build_resource_metrics(build_gauge("late", point(1))), minute=1
            ),
            1,
        ),
    ]
    for i, (request_row, n_files) in enumerate(steps):
        write_parquet(tmp_path / f"in/{i}.parquet", [request_row], REQUEST_SCHEMA)
        store = WideStore(spark, str(tmp_path / "store"))
        stream_requests(
            store, feed, LoadOptions(ttl_hours=1), 0 * MINUTE
        ).awaitTermination()
        assert len(list_parquet_files(store.location)) == n_files
    assert {t.metric: t.rows_expired for t in store.tables.values()} == {
        "quiet": 1,
        "late": 1,
    }


@pytest.mark.parametrize(("every", "n_kept"), [(70, 2), (71, 3)])
def test_expiry_runs_only_after_interval_elapses(store, every, n_kept):
    request_rows = (
        build_request(m, build_resource_metrics(build_gauge("m", point(1))), minute=m)
        for m in (0, 65, 70)
    )
    feed = create_replay_feed(requests(*request_rows), "request_id")
    stream_requests(
        store, feed, LoadOptions(ttl_hours=1), every * MINUTE
    ).awaitTermination()
    assert store.points().count() == n_kept


def test_points_beyond_allowed_lateness_are_routed_to_late_points_table(tables):
    data_points = point(1.0, minute=-120), point(9.0, {"k": "v"}, minute=-121)
    live_tables.update_windows(tables, create_points_batch(*data_points))
    assert_rows_equal(
        tables.read(live_tables.LATE_POINTS).selectExpr("val", "tags.k"), [(9.0, "v")]
    )
    windows_df = live_tables.read_windows(tables)
    shared_window_df = windows_df.where(windows_df.window_start == at(-135))
    assert_rows_equal(
        shared_window_df.select("n_values", "max_val", "n_late"), [(1, 1.0, 1)]
    )


def test_late_point_does_not_overwrite_latest_value(tables):
    live_tables.update_latest_values(tables, create_points_batch(point(2.0, minute=5)))
    live_tables.update_latest_values(
        tables, create_points_batch(point(1.0, minute=4), request_id=2)
    )
    assert_rows_equal(
        live_tables.read_latest_values(tables).select("val", "request_id"), [(2.0, 1)]
    )


def test_late_point_merges_two_sessions_across_midnight(tables):
    sessions_layout = live_tables.HOST_SESSIONS
    live_tables.update_host_sessions(
        tables, create_points_batch(point(1, minute=700), point(1, minute=760))
    )
    assert tables.read(sessions_layout).count() == 2
    live_tables.update_host_sessions(tables, create_points_batch(point(1, minute=730)))
    merged_df = tables.read(sessions_layout).select("first_ts", "last_ts", "n_points")
    assert_rows_equal(merged_df, [(at(700), at(760), 3)])


def test_late_parent_resolves_orphan_spans_exactly_once(tables):
    child = {"trace_id": "t", "span_id": "c", "parent_span_id": "p", "ts": at(0)}
    parent = {"trace_id": "t", "span_id": "p", "ts": at(-3000)}
    steps = [
        ([child], (1, 1, False)),
        ([parent, child], (2, 0, True)),
        ([parent], (2, 0, True)),
    ]
    for spans, expected in steps:
        update_traces(tables, create_dataframe(spans, SPANS))
        assert_rows_equal(
            read_traces(tables).select("n_spans", "n_orphans", "is_complete"),
            [expected],
        )


@pytest.mark.parametrize("parent_ts", [at(-3000), at(3000), None])
def test_child_matches_previously_ingested_parent_regardless_of_timestamp(
    tables, parent_ts
):
    parent = {"trace_id": "t", "span_id": "p", "ts": parent_ts}
    child = {"trace_id": "t", "span_id": "c", "parent_span_id": "p", "ts": at(0)}
    for span_row in (parent, child):
        update_traces(tables, create_dataframe([span_row], SPANS))
    assert_rows_equal(read_traces(tables).select("n_spans", "is_complete"), [(2, True)])


def span(trace_id: str, span_id: str, parent_span_id: str | None, minute: int) -> dict:
    return {
        "trace_id": trace_id,
        "span_id": span_id,
        "parent_span_id": parent_span_id,
        "ts": at(minute),
    }


@pytest.fixture
def opened(tables, monkeypatch) -> list[str]:
    """Record the segments that are read or dropped after fixture setup."""
    accessed_segments = []
    original_paths = tables.paths
    monkeypatch.setattr(
        tables,
        "paths",
        lambda segments: accessed_segments.extend(segments) or original_paths(segments),
    )
    return accessed_segments


@pytest.mark.parametrize(
    "update", [live_tables.update_host_sessions, live_tables.update_latest_values]
)
def test_late_point_does_not_read_or_rewrite_unrelated_history(tables, opened, update):
    update(
        tables,
        create_points_batch(
            *(point(1, {"host.name": str(day)}, 1440 * day) for day in range(5))
        ),
    )
    files_before = list_parquet_files(tables.location)
    update(
        tables, create_points_batch(point(1, {"host.name": "new"}, -1440), request_id=2)
    )
    assert not opened and files_before < list_parquet_files(tables.location)


def test_single_span_reads_only_its_partition_and_clears_pending_parent(tables, opened):
    update_traces(
        tables,
        create_dataframe(
            [span(str(i), "child", "root", 300 * i) for i in range(4)], SPANS
        ),
    )
    opened.clear()
    update_traces(tables, create_dataframe([span("0", "root", None, 0)], SPANS))
    assert len({segment.partition_path for segment in opened}) == 1
    assert_rows_equal(
        tables.read(PENDING_PARENTS).select("trace_id"), [("1",), ("2",), ("3",)]
    )


def test_compaction_merges_appended_changes_and_clears_pending_parents_across_partitions(
    tables,
):
    for i in range(COMPACTION_WRITE_THRESHOLD):
        update_traces(
            tables,
            create_dataframe(
                [span("t", str(i), str(i - 1) if i else None, 300 * i)], SPANS
            ),
        )
        live_tables.update_latest_values(
            tables, create_points_batch(point(i, minute=i % 5), request_id=i)
        )
    assert (
        tables.read(TRACES).count()
        == tables.read(live_tables.LATEST_VALUES).count()
        == 1
    )
    assert not tables.segments(PENDING_PARENTS)
    assert_rows_equal(
        read_traces(tables).select("n_spans", "is_complete"),
        [(COMPACTION_WRITE_THRESHOLD, True)],
    )
    assert_rows_equal(live_tables.read_latest_values(tables).select("val"), [(4.0,)])


def test_stream_bounds_segment_count_despite_interrupted_compaction(spark, tmp_path):
    minutes = [0] * 5 + [1440] * 4 + [0, 1440]
    request_rows = [
        build_request(i, build_resource_metrics(build_gauge("m", point(i))), minute=m)
        for i, m in enumerate(minutes)
    ]
    snapshots = []

    def record_segments(_: int) -> None:
        snapshots.append(WideStore(spark, str(tmp_path)).segments(WIDE))

    feed = create_replay_feed(
        requests(*request_rows), "request_id", n_batches=len(request_rows)
    )
    feed = replace(feed, after_batch=record_segments)
    store = run_with_stop_in_rewrite(
        spark,
        str(tmp_path),
        lambda target_store: stream_requests(target_store, feed, compacting=True),
    )
    assert_rows_equal(
        store.points().select("val"), [(float(i),) for i in range(len(request_rows))]
    )
    closed_day_segments = [
        [s for s in segments if s.day() == date(2025, 3, 10)] for segments in snapshots
    ]
    assert list(map(len, closed_day_segments)) == [1, 2, 3, 1, 2] + [1] * 6
    assert (
        closed_day_segments[5]
        == closed_day_segments[8]
        != closed_day_segments[9]
        == closed_day_segments[10]
    )
    assert all(
        max(Counter(s.day() for s in segments).values()) <= 3 for segments in snapshots
    )


def test_span_stream_removes_expired_spans_and_keeps_null_timestamps(spark, tmp_path):
    spans = [
        {"trace_id": "t", "span_id": str(ts), "ts": ts}
        for ts in (at(-61), at(-60), None)
    ]
    store = SpanStore(spark, str(tmp_path))
    feed = create_replay_feed(create_dataframe(spans, SPANS), "span_id")
    options = LoadOptions(ttl_hours=1)
    rules = SpanRules("name", ())
    stream_spans(
        store, feed, rules, options, 0 * MINUTE, clock=lambda: at(0)
    ).awaitTermination()
    assert_rows_equal(store.spans().select("ts"), [(at(-60),), (None,)])
    assert_rows_equal(
        store.table(*next(iter(store.tables)), now=at(1)).select("ts"), [(None,)]
    )


def test_export_file_stream_ingests_each_line_exactly_once_in_order(spark, tmp_path):
    (tmp_path / "in").mkdir()
    feed = Feed(str(tmp_path / "in"), str(tmp_path / "checkpoint"))

    def start_query(feed: Feed):
        return stream_lines(
            WideStore(spark, str(tmp_path / "store")), feed, clock=lambda: at(7)
        )

    for name in "ab":
        (tmp_path / f"in/{name}.jsonl").write_text(
            f"{build_json_payload()}\nnot JSON\n{build_json_payload()}\n"
        )
        run_with_restart(start_query, feed)
    store = WideStore(spark, str(tmp_path / "store"))
    points_df = store.points().select("arrival.request_id", "ts")
    assert_rows_equal(points_df, [(i, at(7)) for i in (0, 2, 3, 5)])
    dead_letters_df = store.read(DEAD_LETTERS).select("file_name", "line_no")
    assert_rows_equal(dead_letters_df, [("a.jsonl", 2), ("b.jsonl", 2)])


def test_deduplication_scans_batch_once_without_extra_shuffle(tables, monkeypatch):
    plans = []
    original_read = tables.read
    original_write = tables.write
    # Force a sort-merge join to simulate a history that is too large to broadcast.
    monkeypatch.setattr(
        tables, "read", lambda *args: original_read(*args).hint("merge")
    )
    monkeypatch.setattr(
        tables,
        "write",
        lambda *args: plans.append(get_physical_plan(args[1])) or original_write(*args),
    )
    for request_id in (1, 2):
        batch_df = create_points_batch(
            point(1.0, minute=0), point(2.0), request_id=request_id
        )
        live_tables.pass_first_copies(tables, batch_df)
    first_plan_nodes, second_plan_nodes = (
        re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE) for plan in plans
    )
    assert (
        first_plan_nodes.count("InMemoryTableScan"),
        second_plan_nodes.count("InMemoryTableScan"),
    ) == (0, 1)
    batch_side_plan = plans[1].split("SortMergeJoin")[1].split("InMemoryTableScan")[0]
    assert "Exchange" not in batch_side_plan and "Sort" not in batch_side_plan


@pytest.mark.parametrize("in_one_batch", [False, True])
def test_deduplication_compares_exact_values_and_keeps_points_without_timestamps(
    tables, in_one_batch
):
    def create_duplicated_batch(request_id: int, *values: float):
        timestamped_points = (point(value, minute=0) for value in values)
        points_df = create_points_batch(
            *timestamped_points, point(1.0), point(1.0), request_id=request_id
        )
        return points_df.union(points_df)

    next_float = math.nextafter(0.1, 1)
    batches = [
        create_duplicated_batch(1, math.nan, -0.0, 0.1, math.inf),
        create_duplicated_batch(2, math.nan, 0.0, next_float, -math.inf),
    ]
    for batch_df in (
        [batches[0].union(batches[1])]
        if in_one_batch
        else [*batches, create_points_batch()]
    ):
        live_tables.pass_first_copies(tables, batch_df)
    deduplicated_df = tables.read(live_tables.DEDUPLICATED_POINTS).select(
        "point_ts", "request_id", "val"
    )
    expected_timestamped = [
        (1, "nan"),
        (1, "-0.0"),
        (1, "0.1"),
        (1, "inf"),
        (2, repr(next_float)),
        (2, "-inf"),
    ]
    assert_rows_equal(
        [
            (point_ts, request_id, repr(val))
            for point_ts, request_id, val in collect_rows(deduplicated_df)
        ],
        [
            *((at(0), *row) for row in expected_timestamped),
            *[(None, 1, "1.0"), (None, 2, "1.0")] * 2,
        ],
    )
