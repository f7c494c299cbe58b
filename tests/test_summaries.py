"""Tests for summary tables: incremental merges, daily partition overwrites and sketch accuracy."""

import math

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from gaugeyard.analytics import rollups, sketches
from gaugeyard.plans import series
from gaugeyard.plans.sql import statement
from gaugeyard.store.group import LoadId
from tests.builders import NOON, at, list_parquet_files, points, stored
from tests.comparison import assert_rows_equal, connect_duckdb, collect_rows

MINUTES_PER_DAY = 24 * 60


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_catalog_update_is_idempotent_per_load_id(tables):
    initial_df = points(stored(0, 1.0, k="a"), stored(0, 1.0, k="b"))
    rollups.update_catalog(tables, initial_df, LoadId("1"))
    for _ in range(2):
        incremental_df = points(stored(5, 1.0, k="b"), stored(5, None, k="c"))
        rollups.update_catalog(tables, incremental_df, LoadId("2"))
    assert_rows_equal(
        rollups.read_catalog(tables).select("tags", "n_rows", "merge_action"),
        [("k=a", 1, "unchanged"), ("k=b", 2, "updated"), ("k=c", 1, "inserted")],
    )


def test_catalog_update_does_not_rewrite_inactive_series(tables):
    initial_df = points(
        stored(-2 * MINUTES_PER_DAY, 1.0, k="quiet"),
        stored(-MINUTES_PER_DAY, 1.0, k="busy"),
    )
    rollups.update_catalog(tables, initial_df, LoadId("1"))
    files_before = list_parquet_files(tables.location)
    rollups.update_catalog(tables, points(stored(0, 1.0, k="busy")), LoadId("2"))
    (unchanged_file,) = files_before & list_parquet_files(tables.location)
    assert unchanged_file.parent.name == "last_day=2025-03-08"


def test_rollup_merge_is_idempotent_and_does_not_rewrite_other_days(tables):
    initial_df = points(stored(-MINUTES_PER_DAY, 1.0), stored(0, 2.0))
    rollups.update_rollup(tables, initial_df, LoadId("old"), initial=True)
    files_before = list_parquet_files(tables.location)
    for _ in range(2):
        rollups.update_rollup(
            tables, points(stored(5, 4.0), stored(6, math.nan)), LoadId("new")
        )
    assert_rows_equal(
        rollups.read_rollup(tables).select("hour_start", "avg_val", "n_merged"),
        [(at(-MINUTES_PER_DAY), 1.0, 0), (NOON, 3.0, 1)],
    )
    assert [
        path.parent.name for path in files_before & list_parquet_files(tables.location)
    ] == ["day=2025-03-09"]


def test_downsampling_rerun_overwrites_only_affected_day(tables):
    rollups.downsample(
        tables, points(stored(-MINUTES_PER_DAY, 1.0), stored(0, 2.0), stored(60, 3.0))
    )
    rollups.downsample(tables, points(stored(0, 9.0)))
    for resolution in ("hour", "day"):
        means_df = rollups.read_downsampled(tables, resolution).select("avg_val")
        assert_rows_equal(means_df, [(1.0,), (9.0,)])


@pytest.fixture
def many_series(spark):
    """Return 200,000 rows spanning two days, where one user has 2% of the rows and another just under 1%."""
    user_expr = "CASE WHEN id % 50 = 0 THEN 'heavy' WHEN id % 101 = 0 THEN 'light' ELSE string(id) END"
    return spark.range(200_000).select(
        lit("d").alias("db"),
        lit("m").alias("metric"),
        timestamp_seconds(col("id") % 172_800).alias("ts"),
        expr(f"map('user', {user_expr})").alias("tags"),
    )


def test_series_sketches_are_small_and_accurate_at_high_cardinality(
    tables, many_series
):
    sketches.write_series_sketches(tables, many_series)
    (overall,) = (
        sketches.estimate_series_cardinality(tables).where("grain = 'all'").collect()
    )
    exact_count = many_series.selectExpr("tags.user").distinct().count()
    assert overall.approx_series == pytest.approx(exact_count, rel=0.05)
    assert (
        tables.read(sketches.SERIES_SKETCHES).where("length(sketch) > 20000").isEmpty()
    )


def test_heavy_hitter_is_detected_when_cardinality_far_exceeds_sketch_capacity(
    many_series,
):
    ((key, value, n_rows, n_key_rows),) = collect_rows(
        sketches.find_frequent_tag_values(many_series)
    )
    assert (key, value, n_key_rows) == ("user", "heavy", 200_000)
    assert n_rows == pytest.approx(4000, abs=200)


def test_series_estimates_match_exact_counts(spark, data_dir):
    query = statement("partial/exact_series_counts")
    expected = {row[:3]: row[3] for row in query_duckdb(data_dir, query)}
    actual = {
        row[1:4]: row[4]
        for row in collect_rows(series.approx_series_cardinality(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = statement("partial/sorted_daily_values")
    exact_values = {row[:3]: row[3] for row in query_duckdb(data_dir, query)}
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(series.approx_value_quantiles(spark, data_dir))
    }
    assert actual.keys() == exact_values.keys()
    for key, values in exact_values.items():
        n = len(values)
        assert actual[key][:3] == (n, values[0], values[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), actual[key][3:], strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_frequent_tag_values_match_exact_counts(spark, data_dir):
    query = statement("partial/exact_tag_value_counts")
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(series.approx_heavy_tag_values(spark, data_dir))
    }
    for key, value, n_rows, n_key_rows in query_duckdb(data_dir, query):
        if (key, value) in actual:
            estimate, total = actual.pop((key, value))
            assert total == n_key_rows and n_rows >= 0.01 * total >= abs(
                estimate - n_rows
            )
        else:
            assert n_rows < 0.02 * n_key_rows
    assert not actual
