"""Tests for forecasting and clustering, using held-out hours and synthetic seasonal series."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gaugeyard.analytics.models import (
    CLUSTER_PROFILES,
    cluster_profiles,
    forecast_hourly_means,
)
from gaugeyard.plans.series import cpu_forecast, load_profile_clusters
from gaugeyard.plans.sql import statement
from tests.builders import NOON, points, stored
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)


def generate_seasonal_series(
    host: str, peak_hour: int, level: float, hours: range
) -> list[dict]:
    rng = Random(host)
    seasonal_factors = (
        1 + 0.6 * math.cos((hour - peak_hour) * math.pi / 12) for hour in hours
    )
    noisy_values = (
        level * (factor + rng.gauss(0, 0.03)) for factor in seasonal_factors
    )
    return [
        stored(60 * hour, val, host=host)
        for hour, val in zip(hours, noisy_values, strict=True)
    ]


def test_forecast_job_reports_exact_baselines_and_actuals(spark, data_dir):
    result_df = cpu_forecast(spark, data_dir).drop("forecast_val")
    assert_matches_sql(result_df, data_dir, statement("partial/past_and_actual_load"))


def test_forecast_outperforms_mean_baseline_on_held_out_hours(spark, sample_dir):
    errors_df = cpu_forecast(spark, sample_dir).selectExpr(
        "avg(abs(forecast_val - actual_val))", "avg(abs(baseline_val - actual_val))"
    )
    forecast_mae, baseline_mae = errors_df.first()
    assert forecast_mae <= 0.7 * baseline_mae


def test_forecast_is_independent_of_future_rows_and_row_order(spark):
    history_rows = generate_seasonal_series(
        "a", 3, 0.4, range(-60, 0)
    ) + generate_seasonal_series("brief", 3, 0.4, range(-47, 0))
    future_rows = [
        stored(0, 99.0, host="a"),
        stored(1, math.nan, host="a"),
        stored(0, 1.0, host="brief"),
    ]
    without_future_df = forecast_hourly_means(points(*history_rows), NOON)
    with_future_df = forecast_hourly_means(
        points(*future_rows, *reversed(history_rows)).repartition(5), NOON
    )
    predictions = [
        sorted(collect_rows(df.select("tags", "forecast_val")))
        for df in (without_future_df, with_future_df)
    ]
    assert predictions[0] == predictions[1] and len(predictions[0]) == 12
    history_mean = sum(row["val"] for row in history_rows[:60]) / 60
    with_actuals_df = with_future_df.where("actual_val IS NOT NULL")
    assert_rows_equal(
        with_actuals_df.select("hour_start", "baseline_val", "actual_val"),
        [(NOON, history_mean, 99.0)],
    )


def test_forecast_is_finite_with_missing_hours_of_day_and_large_values(spark):
    morning_rows = [
        stored(-60 * (24 * day + hour), 1e200)
        for day in range(9)
        for hour in range(3, 9)
    ]
    forecasts = collect_rows(
        forecast_hourly_means(points(*morning_rows), NOON).select("forecast_val")
    )
    assert len(forecasts) == 12 and all(math.isfinite(value) for (value,) in forecasts)


def test_hosts_with_same_daily_profile_share_cluster_regardless_of_scale(tables):
    rows = [
        row
        for peak_hour in (0, 6, 12, 18)
        for level in (1, 3, 10)
        for row in generate_seasonal_series(
            f"{peak_hour}-{level}", peak_hour, level, range(48)
        )
    ]
    rows += generate_seasonal_series(
        "partial", 0, 1, range(23)
    ) + generate_seasonal_series("idle", 0, 0, range(24))
    assignments = dict(
        collect_rows(
            cluster_profiles(tables, points(*rows)).select("tags", "cluster_no")
        )
    )
    assert len(assignments) == 12 and set(assignments.values()) == {0, 1, 2, 3}
    assert (
        len({(tags.split("-")[0], cluster) for tags, cluster in assignments.items()})
        == 4
    )
    assert_rows_equal(
        tables.read(CLUSTER_PROFILES).selectExpr("n_series", "size(mean)"),
        [(3, 24)] * 4,
    )

    rerun_df = cluster_profiles(tables, points(*reversed(rows)).repartition(7))
    assert dict(collect_rows(rerun_df.select("tags", "cluster_no"))) == assignments


@pytest.mark.parametrize("n_hosts", [0, 1, 3])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(tables, n_hosts):
    rows = [
        stored(60 * hour, 2.0**i, host=str(i))
        for i in range(n_hosts)
        for hour in range(24)
    ]
    result_df = cluster_profiles(tables, points(*rows))
    assert_rows_equal(result_df.select("cluster_no", "distance"), [(0, 0.0)] * n_hosts)


def test_clustering_at_least_halves_sum_of_squared_distances(spark, sample_dir):
    query = statement("partial/load_by_hour_of_day")
    with connect_duckdb(sample_dir) as connection:
        hourly_means = {
            row[:2]: np.array(row[2]) for row in connection.sql(query).fetchall()
        }
    profiles = {key: means / means.mean() for key, means in hourly_means.items()}
    assignments = collect_rows(load_profile_clusters(spark, sample_dir))
    profiles_by_cluster = defaultdict(list)
    for db, tags, _, cluster_no, _ in assignments:
        profiles_by_cluster[cluster_no].append(profiles[db, tags])

    assert len(assignments) == len(profiles)
    for db, tags, mean_load, cluster_no, distance in assignments:
        centroid_offset = profiles[db, tags] - np.mean(
            profiles_by_cluster[cluster_no], axis=0
        )
        assert mean_load == pytest.approx(hourly_means[db, tags].mean())
        assert distance == pytest.approx(np.linalg.norm(centroid_offset), abs=1e-9)
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert sum(row[-1] ** 2 for row in assignments) <= total_sum_of_squares / 2


def test_forecast_is_accurate_across_magnitudes(spark):
    levels = (1e-300, 1e-13, 1.0, 65_536.0, 1e16, 1e300)
    rows = [
        row
        for level in levels
        for row in generate_seasonal_series(str(level), 3, level, range(-60, 12))
    ]
    mae_ratio = expr(
        "avg(abs(forecast_val - actual_val)) / avg(abs(baseline_val - actual_val))"
    )
    ratios = collect_rows(
        forecast_hourly_means(points(*rows), NOON).groupBy("tags").agg(mae_ratio)
    )
    assert len(ratios) == len(levels) and all(ratio < 0.2 for _, ratio in ratios)
