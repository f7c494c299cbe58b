"""Jobs that expose each stage of a load, for debugging where a point was changed or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    posexplode,
    size,
    sort_array,
)

from gaugeyard.analytics.attributes import attribute_usage
from gaugeyard.analytics.schema_changes import plan_schema_changes
from gaugeyard.functions.columns import flatten_arrays, coalesce_zero
from gaugeyard.functions.labels import as_label
from gaugeyard.functions.numbers import finite_sum
from gaugeyard.operators import flatten
from gaugeyard.operators.flatten import ARRIVAL_COLUMNS, flatten_points
from gaugeyard.operators.inference import first_tag_keys, infer_columns, mark_hash_keys
from gaugeyard.operators.routing import (
    TABLE_KEYS,
    get_accepted_points,
    get_candidate_points,
)
from gaugeyard.operators.span_routing import SpanRules, route_spans, get_rules_for_scope
from gaugeyard.operators.spans import SPAN_KEYS
from gaugeyard.operators.strict import abandon_after_failure
from gaugeyard.sources.schemas import RequestProjection
from gaugeyard.sources.tables import Inputs

ENTRY = ARRIVAL_COLUMNS[:2]
METRIC = ARRIVAL_COLUMNS[:3]
NO_POINTS = RequestProjection(kinds=())


def metrics_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's sender, arrival time, and entry, scope and metric counts."""
    scopes = flatten_arrays(col("resource_metrics.scope_metrics"))
    requests = Inputs(spark, data_dir).requests(NO_POINTS)
    return requests.select(
        "request_id",
        "received_at",
        "sender",
        coalesce_zero(array_size("resource_metrics")).alias("n_entries"),
        size(scopes).alias("n_scopes"),
        size(flatten_arrays(scopes["metrics"])).alias("n_metrics"),
    )


def resource_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's non-empty resource attributes as a string."""
    return _read_entries(spark, data_dir).select(
        *ENTRY, as_label("resource_attrs", keep_empty=True)
    )


def require_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that have a service name and therefore reach the next stage."""
    return flatten.require_service(_read_entries(spark, data_dir)).select(
        *ENTRY, "service"
    )


def metrics_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric, its position in its entry, and whether an earlier metric shadows it."""
    return _read_metrics(spark, data_dir).select(
        *METRIC, "metric", "kind", "unit", "shadowed"
    )


def metric_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate metrics by name within each entry, keeping the first occurrence."""
    return flatten.deduplicate_metrics(_read_metrics(spark, data_dir)).select(
        *METRIC, "metric"
    )


def metric_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's metadata as a string, including empty values."""
    return _read_metrics(spark, data_dir).select(
        *METRIC, as_label("metadata", keep_empty=True)
    )


def gauge_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gauge points with their values."""
    return _read_points_of_kind(spark, data_dir, "gauge")


def sum_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counter points with their raw values, whether delta or cumulative."""
    return _read_points_of_kind(
        spark, data_dir, "sum", "aggregation_temporality", "is_monotonic"
    )


def histogram_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histogram points with their sum (stored as ``val``) and count (not stored)."""
    return _read_points_of_kind(spark, data_dir, "histogram", "count")


def summary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary points with their sum (stored as ``val``) and count (not stored)."""
    return _read_points_of_kind(spark, data_dir, "summary", "count")


def exp_histogram_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponential histogram points with sum, count and scale. Only the sum is stored."""
    return _read_points_of_kind(
        spark, data_dir, "exponential_histogram", "count", "scale"
    )


def points_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the flattened points by metric name and kind."""
    points = flatten_points(Inputs(spark, data_dir).requests())
    return points.groupBy("metric", "kind").agg(
        count("*").alias("n_points"), finite_sum("val").alias("sum_val")
    )


def point_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's own attributes as a string, including empty values."""
    points = flatten_points(Inputs(spark, data_dir).requests())
    return points.select(*ARRIVAL_COLUMNS, as_label("point_attrs", keep_empty=True))


def attr_stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attribute values of different types that collide as strings, merging their series."""
    value_types = sort_array(collect_set("value_type"))
    return (
        attribute_usage(Inputs(spark, data_dir).requests())
        .groupBy("attr_key", "value_text")
        .agg(value_types.alias("value_types"), F.sum("n_uses").alias("n_uses"))
        .where(size("value_types") > 1)
        .withColumn("value_types", array_join("value_types", ","))
    )


def route_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points by service and target database."""
    return (
        _read_candidate_points(spark, data_dir)
        .groupBy("service", "db")
        .agg(count("*").alias("n_points"))
    )


def route_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points and distinct metric kinds routed to each table."""
    counts = count("*").alias("n_points"), count_distinct("kind").alias("n_kinds")
    return _read_candidate_points(spark, data_dir).groupBy(*TABLE_KEYS).agg(*counts)


def merge_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's tags. Point attributes override resource attributes, even if empty."""
    return _read_candidate_points(spark, data_dir).select(
        *ARRIVAL_COLUMNS, as_label("tags", keep_empty=True)
    )


def ingest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's ingestion time and event time."""
    return _read_candidate_points(spark, data_dir).select(
        *ARRIVAL_COLUMNS, "ts", "point_ts"
    )


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points to quarantine because one of their keys cannot be used as a column."""
    rejected = _read_candidate_points(spark, data_dir).where(col("reason").isNotNull())
    labels = (as_label(name, keep_empty=True) for name in ("tags", "fields"))
    return rejected.select(
        *ARRIVAL_COLUMNS, *TABLE_KEYS, "val", *labels, "reason", "bad_key"
    )


def abort_after_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points accepted when each entry is aborted at its first rejected point."""
    validated = abandon_after_failure(_read_candidate_points(spark, data_dir))
    return validated.where(col("reason").isNull()).select(
        *ARRIVAL_COLUMNS, *TABLE_KEYS, "val"
    )


def infer_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the string columns each table needs in addition to ``ts`` and ``val``."""
    columns = mark_hash_keys(
        infer_columns(get_accepted_points(Inputs(spark, data_dir).requests()))
    )
    return columns.where(col("column_name").isNotNull()).select(
        *TABLE_KEYS,
        "column_name",
        col("role").alias("column_role"),
        "is_key",
        "n_points"
    )


def freeze_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash key each table would get in an empty store, one row per key tag."""
    initial_keys = first_tag_keys(
        get_accepted_points(Inputs(spark, data_dir).requests())
    )
    key_tags = posexplode("key_tags").alias("key_pos", "tag_key")
    return initial_keys.select(*TABLE_KEYS, key_tags, "first_request_id")


def new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field columns that a load would add to existing tables."""
    inputs = Inputs(spark, data_dir)
    return (
        plan_schema_changes(
            get_accepted_points(inputs.requests()), inputs.store_tables()
        )
        .where(col("change_type") == "add_field")
        .join(inputs.store_tables(), TABLE_KEYS, "semi")
        .drop("change_type")
    )


def span_route_key(
    spark: SparkSession, data_dir: str, key_scope: str = "name"
) -> DataFrame:
    """Count spans by routing key for ``key_scope``, to help with writing routing rules."""
    route_key = SpanRules(key_scope).route_key.alias("route_key")
    return (
        Inputs(spark, data_dir)
        .spans()
        .groupBy(route_key)
        .agg(count("*").alias("n_rows"))
    )


def span_route(
    spark: SparkSession, data_dir: str, key_scope: str = "status_code"
) -> DataFrame:
    """Return each span's target table under the routing rules for ``key_scope``."""
    return _read_routed_spans(spark, data_dir, key_scope).select(
        *SPAN_KEYS, "route_key", "target_table"
    )


def span_project(
    spark: SparkSession, data_dir: str, key_scope: str = "kind"
) -> DataFrame:
    """Return the tags and fields each span would have in its target table."""
    routed = _read_routed_spans(spark, data_dir, key_scope)
    return routed.select("target_table", as_label("tags"), as_label("fields"))


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.unnest_entries(Inputs(spark, data_dir).requests(NO_POINTS))


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.unnest_metrics(_read_entries(spark, data_dir))


def _read_points_of_kind(
    spark: SparkSession, data_dir: str, kind: str, *members: str
) -> DataFrame:
    projection = RequestProjection((kind,), members)
    points = flatten_points(Inputs(spark, data_dir).requests(projection), projection)
    return points.select(*ARRIVAL_COLUMNS, "metric", "point_ts", "val", *members)


def _read_candidate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_candidate_points(Inputs(spark, data_dir).requests())


def _read_routed_spans(spark: SparkSession, data_dir: str, key_scope: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return route_spans(
        inputs.spans(), get_rules_for_scope(inputs.span_rules(), key_scope)
    )
