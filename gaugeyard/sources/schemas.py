"""Input schemas, defined as DDL strings."""

from dataclasses import dataclass

ATTRIBUTES = """array<struct<key string, value struct<
    string_value string, bool_value boolean, int_value bigint, double_value double,
    bytes_value binary, array_value string, kvlist_value string>>>"""

_EXP_BUCKETS_TYPE = "struct<offset int, bucket_counts array<bigint>>"
_BASE_POINT_FIELDS = {
    "attributes": ATTRIBUTES,
    "start_time_unix_nano": "bigint",
    "time_unix_nano": "bigint",
}
_NUMBER_POINT_FIELDS = _BASE_POINT_FIELDS | {"as_double": "double", "as_int": "bigint"}
_AGGREGATE_POINT_FIELDS = _BASE_POINT_FIELDS | {"count": "bigint", "sum": "double"}

# Data point fields by metric kind. If a metric has several kinds, the first listed takes precedence.
POINT_FIELDS = {
    "gauge": _NUMBER_POINT_FIELDS,
    "sum": _NUMBER_POINT_FIELDS,
    "histogram": _AGGREGATE_POINT_FIELDS
    | {"bucket_counts": "array<bigint>", "explicit_bounds": "array<double>"},
    "summary": _AGGREGATE_POINT_FIELDS
    | {"quantile_values": "array<struct<quantile double, value double>>"},
    "exponential_histogram": (
        _AGGREGATE_POINT_FIELDS
        | {
            "scale": "int",
            "zero_count": "bigint",
            "positive": _EXP_BUCKETS_TYPE,
            "negative": _EXP_BUCKETS_TYPE,
        }
    ),
}
KINDS = tuple(POINT_FIELDS)

# Metric-level fields by kind, shared by all of a metric's data points.
KIND_FIELDS = {
    "gauge": {},
    "sum": {"aggregation_temporality": "int", "is_monotonic": "boolean"},
    "histogram": {"aggregation_temporality": "int"},
    "summary": {},
    "exponential_histogram": {"aggregation_temporality": "int"},
}

# Enum values for aggregation_temporality.
DELTA, CUMULATIVE = 1, 2

PAYLOADS = "payload_id bigint, received_at timestamp, body string"
CORRECTIONS = (
    "correction_id bigint, payload_id bigint, submitted_at timestamp, body string"
)
STORED_POINTS = """db string, metric string, ts timestamp, val double,
    tags map<string,string>, field_values map<string,string>"""
STORE_TABLES = """db string, metric string, key_tags array<string>, field_names array<string>,
    partition_num int, ttl_hours int"""
SPANS = """trace_id string, span_id string, parent_span_id string, name string, kind string,
    status_code string, ts timestamp, end_ts timestamp,
    attributes map<string,string>, resource_attrs map<string,string>"""
SPAN_RULES = """key_scope string, route_key string, target_table string,
    span_dimensions array<string>, span_fields array<string>"""
READINGS = "ts timestamp, sid bigint, value float, flag tinyint"
LOOKUPS = "lookup_id bigint, sid bigint"


@dataclass(frozen=True)
class RequestProjection:
    """The metric kinds and optional fields that a job reads from the requests.

    Spark does not prune nested columns accessed inside a lambda function, so jobs read requests
    with a schema that declares only this projection.
    """

    kinds: tuple[str, ...] = KINDS
    members: tuple[str, ...] = ()


VALUES_ONLY = RequestProjection()
ALL_FIELDS = RequestProjection(
    members=tuple(
        sorted({name for k in KINDS for name in POINT_FIELDS[k] | KIND_FIELDS[k]})
    )
)


def request_schema(projection: RequestProjection = VALUES_ONLY) -> str:
    """Build the DDL schema for requests, which nest entries, scopes, metrics and data points."""
    kind_fields = ", ".join(f"{kind} {_kind_type(kind, projection)}" for kind in KINDS)
    return f"""request_id bigint, received_at timestamp, sender string,
        resource_metrics array<struct<
            resource struct<attributes {ATTRIBUTES}>,
            scope_metrics array<struct<
                scope struct<name string, version string>,
                metrics array<struct<name string, unit string, metadata {ATTRIBUTES}, {kind_fields}>>
            >>
        >>"""


def _kind_type(kind: str, projection: RequestProjection) -> str:
    # For kinds outside the projection, one field is enough to detect the metric's kind.
    selected_fields = {"time_unix_nano"}
    if kind in projection.kinds:
        selected_fields |= {
            "attributes",
            "as_double",
            "as_int",
            "sum",
            *projection.members,
        }

    def format_selected_fields(fields: dict[str, str]) -> list[str]:
        return [
            f"{name} {data_type}"
            for name, data_type in fields.items()
            if name in selected_fields
        ]

    points_field = f"data_points array<struct<{', '.join(format_selected_fields(POINT_FIELDS[kind]))}>>"
    return f"struct<{', '.join([points_field, *format_selected_fields(KIND_FIELDS[kind])])}>"
