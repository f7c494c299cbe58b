"""Jobs that export spans and report on traces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeyard.analytics import traces
from gaugeyard.files import create_scratch_dir
from gaugeyard.functions.labels import as_label
from gaugeyard.ingest.spans import SpanStore, export_spans
from gaugeyard.operators.skew import repartition_small_scan
from gaugeyard.operators.span_routing import (
    compare_routings,
    read_rules,
    get_rules_for_scope,
)
from gaugeyard.plans.site import CPU
from gaugeyard.sources.tables import Inputs


def span_export(
    spark: SparkSession, data_dir: str, key_scope: str = "name"
) -> DataFrame:
    """Export spans to their target tables using the rules for ``key_scope``, and read them back."""
    inputs = Inputs(spark, data_dir)
    rules = get_rules_for_scope(inputs.span_rules(), key_scope)
    store = SpanStore(spark, create_scratch_dir(spark, "spans"))
    export_spans(store, repartition_small_scan(inputs.spans()), rules)
    return store.spans().select(
        "target_table", "ts", as_label("tags"), as_label("fields")
    )


def span_routes_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how spans would be distributed across tables under each key scope's rules."""
    inputs = Inputs(spark, data_dir)
    return compare_routings(inputs.spans(), read_rules(inputs.span_rules()).values())


def span_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly call, error and duration metrics per service and operation."""
    return traces.compute_operation_metrics(Inputs(spark, data_dir).spans())


def service_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of calls between services."""
    return traces.build_call_graph(Inputs(spark, data_dir).spans())


def span_host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate span latency and errors by the host's most recently reported CPU load."""
    inputs = Inputs(spark, data_dir)
    cpu_load_df = inputs.stored_points().where(col("metric") == CPU)
    return traces.compute_latency_by_host_load(inputs.spans(), cpu_load_df)


def span_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's depth and topmost ancestor to expose broken and cyclic traces."""
    return traces.compute_span_depths(Inputs(spark, data_dir).spans())


def trace_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each root span's critical path of last-finishing children and its bottleneck span."""
    return traces.find_critical_paths(Inputs(spark, data_dir).spans())


def error_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the operations where errors originate and how far the errors propagate."""
    return traces.find_error_origins(Inputs(spark, data_dir).spans())
