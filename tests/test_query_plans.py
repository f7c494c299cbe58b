"""Tests for the physical plan properties that keep jobs efficient at scale."""

import re

import pytest
from gaugeyard.operators import bounded
from gaugeyard.operators.inference import infer_columns
from gaugeyard.operators.routing import get_accepted_points
from gaugeyard.plans import readings, requests, series
from gaugeyard.plans.index import discover_jobs
from gaugeyard.sources.schemas import request_schema
from gaugeyard.sources.tables import Inputs
from gaugeyard.store.wide import WideStore
from tests.builders import points
from tests.comparison import get_physical_plan


def steps(plan: str, operator_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_pattern}\b", plan, re.MULTILINE))


def test_flattening_uses_single_scan_without_shuffle_or_python_udfs(spark, sample_dir):
    requests_df = Inputs(spark, sample_dir).table("metric_requests", request_schema())
    plan = get_physical_plan(get_accepted_points(requests_df))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 0)
    assert "Python" not in plan and "bucket_counts" not in plan


def test_each_attribute_list_is_serialized_once(spark, sample_dir):
    assert (
        get_physical_plan(requests.service_metric_summary(spark, sample_dir)).count(
            "Base64.encode"
        )
        == 3
    )


def test_schema_inference_aggregates_before_shuffle_and_sort(spark, sample_dir):
    requests_df = Inputs(spark, sample_dir).table("metric_requests", request_schema())
    plan = get_physical_plan(infer_columns(get_accepted_points(requests_df)))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Sort")
    )


def test_single_metric_report_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir
):
    plan = get_physical_plan(series.zone_rollup(spark, sample_dir))
    assert (
        "EqualTo(metric,process.cpu.utilization)" in plan and "field_values" not in plan
    )


def test_top_series_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_physical_plan(
        series.top_series(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        requests.counter_rates,
        requests.delta_to_cumulative,
        requests.distribution_means,
        series.error_budget_burn,
        readings.readings_time_weighted,
    ],
)
def test_sliced_window_branches_reuse_single_scan(spark, sample_dir, job):
    result_df = job(spark, sample_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    def join_with_lookup():
        return spark.range(10**9).join(
            bounded.create_lookup_df(spark, [(1,), (2,)], "id bigint"), "id"
        )

    assert "BroadcastHashJoin" in get_physical_plan(join_with_lookup())
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 8)
    assert "BroadcastHashJoin" not in get_physical_plan(join_with_lookup())


@pytest.fixture
def write_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each WideStore write as it runs."""
    plans, original_write = [], WideStore.write

    def record_plan_and_write(store, layout, df, *subdirs):
        plans.append(get_physical_plan(df))
        return original_write(store, layout, df, *subdirs)

    monkeypatch.setattr(WideStore, "write", record_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "affected_rows",
        "append_rows",
        "create_on_write",
        "evolve_on_write",
        "hash_partition",
        "ttl_retention",
    ],
)
def test_load_writes_points_without_caching_or_repeating_explode(
    spark, awkward_dir, write_plans, name
):
    discover_jobs()[name](spark, awkward_dir)
    assert write_plans
    assert not any(steps(plan, "(InMemoryRelation|Generate)") for plan in write_plans)


def test_resampling_sorts_samples_without_metric_or_tag_columns(spark, awkward_dir):
    plan = get_physical_plan(series.series_resample(spark, awkward_dir))
    sort_inputs = re.findall(r"^\(\d+\) Sort\b.*\nInput .*: (.*)", plan, re.MULTILINE)
    sample_sort_inputs = [
        columns for columns in sort_inputs if re.search("val#|cell_no#", columns)
    ]
    assert sample_sort_inputs and not any(
        re.search("metric#|tags#", columns) for columns in sample_sort_inputs
    )
