"""Boundary tests for each report, using small inputs and hand-computed expected results."""

import math

from gaugeyard.analytics import (
    cardinality,
    comparisons,
    counters,
    distributions,
    timelines,
    traces,
)
from gaugeyard.sources.schemas import CUMULATIVE, DELTA, READINGS, SPANS
from tests.builders import (
    NOON,
    at,
    build_resource_metrics,
    create_dataframe,
    nanos,
    points,
    build_request,
    requests,
    stored,
)
from tests.comparison import assert_rows_equal

MINUTE_US = 60_000_000


def create_metric_request(
    metric_type: str, temporality: int, *timed_points: tuple[int, dict]
):
    """Create a request with one metric whose data points are built from (minute, fields) pairs."""
    data_points = [
        fields | {"time_unix_nano": nanos(minute)} for minute, fields in timed_points
    ]
    metric_data = {"data_points": data_points, "aggregation_temporality": temporality}
    return requests(
        build_request(
            1,
            build_resource_metrics(
                {"name": "m", metric_type: metric_data | {"is_monotonic": True}}
            ),
        )
    )


def spans(*rows: tuple):
    """Create the spans of one trace from (id, parent, service, start minute, end minute, status)."""
    columns = (
        "span_id",
        "parent_span_id",
        "resource_attrs",
        "ts",
        "end_ts",
        "status_code",
        "trace_id",
    )
    span_rows = (
        (
            span_id,
            parent_id,
            {"service.name": service, "host.name": "h"},
            at(start_minute),
            at(end_minute),
            status,
            "t",
        )
        for span_id, parent_id, service, start_minute, end_minute, status in rows
    )
    return create_dataframe(
        [dict(zip(columns, row, strict=True)) for row in span_rows], SPANS
    )


CALL_TREE = [
    ("r", None, "web", 0, 10, "ERROR"),
    ("a", "r", "cart", 1, 9, "ERROR"),
    ("a", "r", "cart", 1, 9, "ERROR"),
    ("b", "r", "cart", 5, 9, "OK"),
    ("c", "a", "db", 2, 5, "ERROR"),
    ("d", "b", "db", 6, 5, "ERROR"),
]


def test_hourly_rates_treat_decrease_or_new_start_time_as_reset_and_apply_corrections(
    spark,
):
    values = [(0, 10), (1, 99), (1, 16), (2, 4)]
    timed_points = [(minute, {"as_int": value}) for minute, value in values]
    restart_point = (60, {"as_int": 58, "start_time_unix_nano": nanos(30)})
    rates_df = counters.compute_hourly_rates(
        create_metric_request("sum", CUMULATIVE, *timed_points, restart_point)
    )
    expected = [(NOON, 2, 1, 6.0 + 4, 10 / 120), (at(60), 1, 1, 58.0, 1 / 60)]
    assert_rows_equal(rates_df.drop("db", "metric", "tags"), expected)


def test_running_totals_sum_deduplicated_deltas_in_event_time_order(spark):
    timed_points = [
        (5, {"as_int": -1}),
        (0, {"as_int": 3}),
        (0, {"as_int": 3}),
        (2, {}),
    ]
    totals_df = counters.compute_running_totals(
        create_metric_request("sum", DELTA, *timed_points)
    )
    assert_rows_equal(
        totals_df.select("point_ts", "running_val"), [(NOON, 3.0), (at(5), 2.0)]
    )


def test_error_budget_burn_uses_lookback_window_of_six_clock_hours(spark):
    error_rows = [
        stored(minute, value, **{"http.status_code": "503"})
        for minute, value in ((0, 0.0), (1, 1.0))
    ]
    success_rows = [
        stored(minute, value)
        for minute, value in ((0, 0.0), (1, 99.0), (300, 199.0), (360, 50.0))
    ]
    burn_df = counters.compute_error_budget_burn(
        points(*error_rows, *success_rows)
    ).drop("db", "error_increase")
    expected = [
        (NOON, 100.0, 0.01, 10.0),
        (at(300), 100.0, 0.0, 5.0),
        (at(360), 50.0, 0.0, 0.0),
    ]
    assert_rows_equal(burn_df, expected)


def test_resample_interpolates_up_to_one_hour_and_forward_fills_under_one_hour(spark):
    samples_df = points(
        stored(0, 1.0), stored(60, 4.0), stored(60, 5.0), stored(121, 9.0)
    )
    resampled_df = timelines.resample(samples_df).select(
        "grid_ts", "carried_val", "interpolated_val"
    )
    expected = [(0, 1.0, 1.0), (30, 1.0, 3.0), (60, 5.0, 5.0), (90, 5.0, None)]
    expected += [(150, 9.0, None), (180, 9.0, None)]
    assert_rows_equal(
        resampled_df, [(at(minute), *values) for minute, *values in expected]
    )


def test_interval_of_exactly_forty_minutes_is_not_a_gap(spark):
    gaps_df = timelines.find_gaps(
        points(stored(0, None), stored(40, 1.0), stored(81, 1.0)), at(122)
    )
    expected = [(at(40), at(81), 41 * MINUTE_US), (at(81), None, 41 * MINUTE_US)]
    assert_rows_equal(gaps_df.select("gap_start", "gap_end", "gap_us"), expected)


def test_as_of_join_matches_limits_up_to_two_hours_old(spark):
    usage_df = points(*(stored(minute, 50.0) for minute in (-1, 0, 120, 121, 200)))
    ratios_df = timelines.join_usage_to_limits(
        usage_df, points(stored(0, 200.0), stored(200, 0.0))
    )
    expected = [(None, None), (200.0, 0.25), (200.0, 0.25), (None, None), (0.0, None)]
    assert [row[-2:] for row in ratios_df.orderBy("ts").collect()] == expected


def test_alert_requires_three_samples_strictly_above_threshold_without_gap(spark):
    values_by_minute = {
        0: 2.0,
        1: 2.0,
        2: 1.0,
        3: 2.0,
        43: 7.0,
        44: 2.0,
        45: 2.0,
        86: 2.0,
        87: 2.0,
    }
    episodes_df = timelines.find_alert_episodes(
        points(*map(stored, values_by_minute, values_by_minute.values())), {"m": 1.0}
    )
    assert_rows_equal(
        episodes_df.drop("db", "metric", "tags"), [(at(3), at(44), at(45), 4, 7.0)]
    )


def test_time_weighted_means_forward_fill_into_next_hour_up_to_max_duration(spark):
    readings_df = create_dataframe(
        [(at(45), 1, 2.0, 0), (at(50), 1, 8.0, 0), (at(55), 1, math.nan, 0)], READINGS
    )
    expected = [(1, NOON, 15 * MINUTE_US, 6.0), (1, at(60), 5 * MINUTE_US, 8.0)]
    assert_rows_equal(timelines.compute_time_weighted_means(readings_df), expected)


def test_cumulative_histograms_contribute_delta_or_full_value_after_reset(spark):
    totals = [(0, 10, 100.0), (1, 14, 120.0), (2, 1, 10.0)]
    timed_points = [
        (minute, {"count": count, "sum": total}) for minute, count, total in totals
    ]
    means_df = distributions.compute_hourly_means(
        create_metric_request("histogram", CUMULATIVE, *timed_points)
    )
    assert_rows_equal(
        means_df.select("n_observations", "total", "mean_val"), [(5, 30.0, 6.0)]
    )


def test_percentiles_interpolate_within_bucket_and_clamp_to_last_bound(spark):
    bucket_counts = [[40, 20, 0], [0, 35, 5], [1, 1]]
    timed_points = enumerate(
        {"explicit_bounds": [10.0, 21.0], "bucket_counts": counts}
        for counts in bucket_counts
    )
    percentiles_df = distributions.compute_hourly_percentiles(
        create_metric_request("histogram", DELTA, *timed_points)
    )
    assert_rows_equal(
        percentiles_df.drop("db", "metric", "hour_start"),
        [("10,21", 100, 12.0, 21.0, 21.0)],
    )


def test_exponential_histogram_merge_downscales_buckets_including_negative_indexes(
    spark,
):
    fine_histogram = {
        "scale": 1,
        "zero_count": 2,
        "positive": {"offset": -3, "bucket_counts": [1, 2, 4, 8]},
    }
    coarse_histogram = {"scale": 0, "positive": {"offset": 0, "bucket_counts": [16]}}
    requests_df = create_metric_request(
        "exponential_histogram", DELTA, (0, fine_histogram), (1, coarse_histogram)
    )
    merged_df = distributions.merge_exponential_histograms(requests_df)
    expected = [
        ("zero", 0, 2),
        ("positive", -2, 1),
        ("positive", -1, 6),
        ("positive", 0, 24),
    ]
    assert_rows_equal(
        merged_df.select("side", "bucket_index", "n_observations"), expected
    )


def test_top_series_are_ordered_by_nearest_rank_p95_then_by_name(spark):
    rows = [stored(0, float(value), host="b") for value in range(1, 21)]
    rows += [stored(0, 19.0, host="a"), stored(0, 18.5, host="c")]
    top_series_df = comparisons.get_top_series_by_p95(points(*rows), n_top=2).select(
        "rank_no", "tags", "p95"
    )
    assert_rows_equal(top_series_df, [(1, "host=a", 19.0), (2, "host=b", 19.0)])


def test_correlation_preserves_sign_at_any_scale_and_is_null_for_constant_series(spark):
    factors = {"huge": -1e160, "tiny": -1e-170, "plain": 3.0, "flat": 0.0}
    rows = [stored(60 * hour, 1e200 * hour, "target") for hour in range(24)]
    rows += [
        stored(60 * hour, factor * hour, host=host)
        for host, factor in factors.items()
        for hour in range(24)
    ]
    rows += [stored(60 * hour, float(hour), host="brief") for hour in range(23)]
    correlations_df = comparisons.correlate_with_metric(
        points(*rows), "d", "target"
    ).select("tags", "correlation")
    expected = {"huge": -1.0, "tiny": -1.0, "plain": 1.0, "flat": None}
    assert_rows_equal(
        correlations_df, [(f"host={host}", value) for host, value in expected.items()]
    )


def test_dropping_tag_merges_series_including_those_without_the_tag(spark):
    tag_sets = [
        {"a": "1", "b": "1"},
        {"a": "2", "b": "1"},
        {"a": "", "b": "1"},
        {"b": "2"},
    ]
    impact_df = cardinality.compute_tag_cardinality_impact(
        points(*(stored(0, 1.0, **tags) for tags in tag_sets))
    )
    assert_rows_equal(
        impact_df.drop("db", "metric"), [("a", 2, 2, 4, 2), ("b", 4, 2, 4, 3)]
    )


def test_series_counts_as_resumed_only_after_empty_clock_hour(spark):
    churn_df = cardinality.compute_series_churn(
        points(stored(0, 1.0), stored(119, 1.0), stored(180, 1.0))
    )
    expected = [(NOON, 1, 1, 0, 0), (at(60), 1, 0, 0, 0), (at(180), 1, 0, 1, 1)]
    assert_rows_equal(churn_df.drop("db"), expected)


def test_trace_reports_deduplicate_spans_and_exclude_negative_durations(spark):
    metrics_df = traces.compute_operation_metrics(spans(*CALL_TREE)).drop(
        "span_name", "hour_start"
    )
    expected = [
        ("web", 1, 1, 1, 10, 10),
        ("cart", 2, 1, 2, 6, 8),
        ("db", 2, 2, 1, 3, 3),
    ]
    assert_rows_equal(
        metrics_df, [(*row[:4], row[4] * 6e7, row[5] * MINUTE_US) for row in expected]
    )
    call_graph_df = traces.build_call_graph(spans(*CALL_TREE))
    assert_rows_equal(
        call_graph_df,
        [("web", "cart", 2, 1, 1, 6 * 6e7), ("cart", "db", 2, 2, 1, 3 * 6e7)],
    )


def test_critical_path_breaks_end_time_ties_by_lowest_span_id(spark):
    paths_df = traces.find_critical_paths(spans(*CALL_TREE))
    assert_rows_equal(paths_df, [("t", "r", 3, "c", "a", "cart", 5 * MINUTE_US)])


def test_error_propagation_stops_at_first_successful_ancestor(spark):
    origins_df = traces.find_error_origins(spans(*CALL_TREE)).drop("span_name")
    assert_rows_equal(origins_df, [("db", 2, 1, 3, 3)])
    error_chain = [
        (str(i), str(i - 1), f"service {i % 130}", 0, 1, "ERROR") for i in range(150)
    ]
    assert traces.find_error_origins(spans(*error_chain)).first()[-3:] == (0, 150, 130)


def test_host_load_is_valid_for_thirty_minutes_and_bands_include_lower_bound(spark):
    host_load_df = points(stored(-30, 0.7, db="metrics_web", **{"host.name": "h"}))
    spans_df = spans(("a", None, "web", 0, 1, "OK"), ("b", None, "web", 1, 3, "ERROR"))
    expected = [("web", "high", 1, 0, 6e7), ("web", "unknown", 1, 1, 12e7)]
    assert_rows_equal(
        traces.compute_latency_by_host_load(spans_df, host_load_df), expected
    )
