"""Tests that skew-aware operators match naive, single-task reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sort_array, spark_partition_id, timestamp_millis

from gaugeyard.operators.ancestry import with_ancestry
from gaugeyard.operators.bounded import collect_metadata
from gaugeyard.operators.ordered import (
    SLICE_DURATION,
    asof_join,
    with_lag_lead,
    with_running_aggregates,
)
from gaugeyard.operators.ranks import exact_percentiles
from gaugeyard.operators.skew import salted_join
from tests.builders import at, create_dataframe
from tests.comparison import assert_rows_equal, collect_rows

SAMPLES_SCHEMA = "key int, ts timestamp, val double"


def tick_to_timestamp(tick: int) -> datetime:
    """Convert a tick index to a timestamp, with four ticks per time slice."""
    return at(0) + tick * SLICE_DURATION / 4


def generate_random_series(seed: int) -> dict[int, list[tuple]]:
    """Generate time-ordered (key, ts, val) series, from a single row to several rows per time slice."""
    rng = Random(seed)
    return {
        key: [
            (key, tick_to_timestamp(t), rng.random())
            for t in sorted(rng.sample(range(600), n_rows))
        ]
        for key, n_rows in enumerate([1, 2, 6, 30, 90, 500])
    }


def flatten_series(series: dict[int, list[tuple]]) -> list[tuple]:
    return [row for rows in series.values() for row in rows]


@pytest.mark.parametrize("offsets", [(-1,), (1,), (-1, 2), (-3, 0, 1)])
def test_lag_lead_crosses_slice_boundaries(spark, offsets):
    series = generate_random_series(1)
    offset_specs = {f"near{i}": ("val", offset) for i, offset in enumerate(offsets)}
    expected = [
        (*row, *(rows[i + k][2] if 0 <= i + k < len(rows) else None for k in offsets))
        for rows in series.values()
        for i, row in enumerate(rows)
    ]
    assert_rows_equal(
        with_lag_lead(
            create_dataframe(flatten_series(series), SAMPLES_SCHEMA),
            ["key"],
            "ts",
            **offset_specs,
        ),
        expected,
    )


def test_running_aggregates_accumulate_across_slices(spark):
    series = generate_random_series(2)
    expected = []
    for rows in series.values():
        values = [val for _, _, val in rows]
        running_aggregates = zip(
            rows, accumulate(values), accumulate(values, max), strict=True
        )
        expected += [(*row, total, peak) for row, total, peak in running_aggregates]
    samples_df = create_dataframe(flatten_series(series), SAMPLES_SCHEMA)
    actual_df = with_running_aggregates(
        samples_df, ["key"], "ts", total=(F.sum, "val"), peak=(F.max, "val")
    )
    assert_rows_equal(actual_df, expected)


def test_one_minute_burst_in_single_series_is_distributed_across_partitions(spark):
    n_rows = 60_000
    ts = timestamp_millis("id").alias("ts")
    burst_df = spark.range(n_rows).select("id", ts, lit(0).alias("key"))
    running_count_df = with_running_aggregates(
        burst_df, ["key"], "ts", position=(F.sum, lit(1))
    )
    partition_ids_df = running_count_df.where("position = id + 1").select(
        spark_partition_id()
    )

    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        rows_per_partition = Counter(collect_rows(partition_ids_df))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        rows_per_partition.total() == n_rows
        and max(rows_per_partition.values()) < 0.4 * n_rows
    )


@pytest.mark.parametrize("slices", [0, 2, 5, 32])
def test_asof_join_matches_latest_sample_within_tolerance(spark, slices):
    samples = flatten_series(generate_random_series(3))
    tolerance = slices * SLICE_DURATION
    events = [(key, tick_to_timestamp(t)) for key in range(7) for t in range(0, 800, 3)]

    def find_latest_sample(key, ts):
        candidates = [
            (t, v) for k, t, v in samples if k == key and ts - tolerance <= t <= ts
        ]
        return max(candidates, default=(None, None))

    events_df = create_dataframe(events, "key int, ts timestamp")
    joined_df = asof_join(
        events_df, create_dataframe(samples, SAMPLES_SCHEMA), ["key"], tolerance
    )
    assert_rows_equal(
        joined_df.select("key", "ts", "match.*"),
        [(*e, *find_latest_sample(*e)) for e in events],
    )


@pytest.mark.parametrize("heavy_rows", [2, 10**9])
def test_percentiles_are_exact_for_large_and_small_groups(spark, heavy_rows):
    rng = Random(4)
    groups = {
        "huge": [rng.lognormvariate(0, 3) for _ in range(120_000)],
        "ties": [float(rng.randint(0, 3)) for _ in range(500)] + [None] * 50,
        "hundred": [float(i) for i in range(100)],
        "one": [7.0],
        "nulls": [None] * 5,
    }
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for key, values in groups.items():
        sorted_values = sorted(value for value in values if value is not None)
        ranks = [
            (percentile * len(sorted_values) + 99) // 100
            for percentile in percentiles.values()
        ]
        percentile_values = [
            sorted_values[rank - 1] if sorted_values else None for rank in ranks
        ]
        expected.append((key, len(sorted_values), *percentile_values))
    df = create_dataframe(
        [(k, v) for k, values in groups.items() for v in values], "key string, v double"
    )
    assert_rows_equal(
        exact_percentiles(df, ["key"], "v", percentiles, heavy_rows), expected
    )


def test_salted_join_distributes_hot_key_and_matches_each_row_once(spark):
    facts = [(0 if i % 2 else i % 7 or None, i) for i in range(2000)]
    names = {0: "heavy", 2: "light", 9: "unused"}
    lookup_df = create_dataframe(list(names.items()), "key int, name string").hint(
        "merge"
    )
    joined_df = salted_join(
        create_dataframe(facts, "key int, id int"), lookup_df, ["key"], "id", "left", 50
    )
    assert_rows_equal(joined_df, [(key, i, names.get(key)) for key, i in facts])

    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        partition_assignments = collect_rows(
            joined_df.select("name", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    hot_key_counts = Counter(
        partition_id for name, partition_id in partition_assignments if name == "heavy"
    )
    assert max(hot_key_counts.values()) < 0.4 * hot_key_counts.total()


@pytest.mark.parametrize("spans_per_task", [10, 1000])
def test_ancestry_traversal_stops_at_roots_and_orphans_and_counts_cycles_once(
    spark, spans_per_task
):
    rng = Random(5)
    parents = defaultdict(
        dict, chain={str(i): str(i - 1) if i else None for i in range(40)}
    )
    parents["lasso"] = {str(i): str(i + 1 if i < 20 else 7) for i in range(21)}
    for trace in map(str, range(12)):
        span_ids = [str(i) for i in range(rng.randint(1, 18))]
        parents[trace] = {
            span: rng.choice([*span_ids, None, "gone"]) for span in span_ids
        }

    def compute_expected_ancestry(trace: str, span: str) -> tuple:
        path = [span]
        while (parent := parents[trace][path[-1]]) in parents[
            trace
        ] and parent not in path:
            path.append(parent)
        top_span_id = None if parent in path else path[-1]
        return (
            trace,
            span,
            top_span_id,
            parent is None,
            len(path),
            sorted({node[-1] for node in path}),
        )

    rows = [
        (t, span, parent, span[-1])
        for t in parents
        for span, parent in parents[t].items()
    ]
    spans_df = create_dataframe(
        rows, "trace_id string, span_id string, parent_span_id string, digit string"
    )
    actual_df = with_ancestry(spans_df, "digit", spans_per_task).select(
        "trace_id",
        "span_id",
        "top_span_id",
        "rooted",
        "n_walked",
        sort_array("gathered"),
    )
    assert_rows_equal(
        actual_df, [compute_expected_ancestry(trace, span) for trace, span, *_ in rows]
    )


def test_collect_metadata_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(5), "ids", most=5)) == 5
    with pytest.raises(ValueError, match="more than 5 ids"):
        collect_metadata(spark.range(6), "ids", most=5)
