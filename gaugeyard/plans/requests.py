"""Jobs that report on the requests and payloads without loading them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeyard.analytics import arrivals, attributes, counters, distributions, losses
from gaugeyard.analytics.schema_changes import plan_schema_changes, detect_tag_drift
from gaugeyard.files import create_scratch_dir
from gaugeyard.functions.labels import as_label
from gaugeyard.operators.flatten import ARRIVAL_COLUMNS, flatten_points
from gaugeyard.operators.routing import get_accepted_points, pivot_to_wide
from gaugeyard.plans.site import HTTP_REQUESTS
from gaugeyard.sources.payloads import decode_payloads
from gaugeyard.sources.schemas import ALL_FIELDS, RequestProjection
from gaugeyard.sources.tables import Inputs
from gaugeyard.store.group import TableGroup

HTTP_COLUMNS = {
    "host_name": "host.name",
    "zone": "zone",
    "http_route": "http.route",
    "http_status_code": "http.status_code",
    "release_ring": "release.ring",
    "schema_rev": "schema.rev",
}


def metric_points_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all five point kinds into one table, keeping the three attribute sets separate."""
    return flatten_points(Inputs(spark, data_dir).requests()).select(
        *ARRIVAL_COLUMNS,
        "metric",
        "kind",
        "val",
        "point_ts",
        as_label("resource_attrs"),
        as_label("point_attrs", keep_empty=True),
        as_label("metadata", keep_empty=True),
    )


def widen_rows(
    spark: SparkSession,
    data_dir: str,
    metric: str = HTTP_REQUESTS,
    columns: Mapping[str, str] = HTTP_COLUMNS,
) -> DataFrame:
    """Pivot the selected tags and fields into columns for one metric across all services."""
    points_df = get_accepted_points(Inputs(spark, data_dir).requests())
    return pivot_to_wide(points_df.where(col("metric") == metric), columns)


def attribute_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming attribute keys, their types and the string stored for each value."""
    return attributes.attribute_usage(Inputs(spark, data_dir).requests())


def nested_attribute_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON stored for array and key-value list attributes in valid payloads."""
    return attributes.nested_attribute_usage(
        decode_payloads(Inputs(spark, data_dir).payloads())
    )


def service_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count, series count and total value per service and metric."""
    return arrivals.summarize_tables(
        get_accepted_points(Inputs(spark, data_dir).requests())
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every point that a load would not store to a rejects table, and list the reasons."""
    tables = TableGroup(spark, create_scratch_dir(spark, "rejects"))
    losses.record_rejects(tables, Inputs(spark, data_dir).requests())
    return tables.read(losses.REJECTS).select(
        *ARRIVAL_COLUMNS, "service", "metric", "reason", "bad_key"
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile points sent per sender and hour against those stored, dropped and rejected."""
    return losses.reconcile_point_counts(Inputs(spark, data_dir).requests())


def shadowed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scopes that lose data because an earlier metric in the entry has the same name."""
    return losses.find_shadowed_metrics(
        Inputs(spark, data_dir).requests(RequestProjection(kinds=()))
    )


def metric_definition_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that mix metric kinds or units in a single value column."""
    return arrivals.find_definition_conflicts(Inputs(spark, data_dir).requests())


def resent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate requests caused by retries and link each to its original."""
    return arrivals.find_duplicate_requests(
        Inputs(spark, data_dir).requests(ALL_FIELDS)
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between event time and write time per service and hour."""
    return arrivals.compute_write_lag(Inputs(spark, data_dir).requests())


def schema_change_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the schema changes that loading the requests would make to the store's tables."""
    inputs = Inputs(spark, data_dir)
    return plan_schema_changes(
        get_accepted_points(inputs.requests()), inputs.store_tables()
    )


def tag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tags that appear after their table's hash key was frozen."""
    inputs = Inputs(spark, data_dir)
    return detect_tag_drift(
        get_accepted_points(inputs.requests()), inputs.store_tables()
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly increases and per-second rates for cumulative counters."""
    return counters.compute_hourly_rates(
        Inputs(spark, data_dir).requests(counters.COUNTER_DETAIL)
    )


def delta_to_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals for delta counters."""
    return counters.compute_running_totals(
        Inputs(spark, data_dir).requests(counters.COUNTER_DETAIL)
    )


def distribution_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean observed value for histograms and summaries."""
    return distributions.compute_hourly_means(
        Inputs(spark, data_dir).requests(distributions.TOTALS_DETAIL)
    )


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles from bucketed histograms merged across hosts."""
    return distributions.compute_hourly_percentiles(
        Inputs(spark, data_dir).requests(distributions.BUCKETS_DETAIL)
    )


def exp_histogram_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exponential histograms across hosts and scales into one per table and hour."""
    requests_df = Inputs(spark, data_dir).requests(
        distributions.EXPONENTIAL_BUCKETS_DETAIL
    )
    return distributions.merge_exponential_histograms(requests_df)
