"""Unnest requests into entries, metrics and points.

Every step is row-local, so flattening takes one scan with no shuffle and also works on streams.
Attribute maps are built inside the exploded arrays so that each is computed once; a column added
later would be recomputed by every filter that Spark pushes down past it. The expressions are
large and needed for every micro-batch, so they are built once and cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from gaugeyard.functions.attributes import attribute_map
from gaugeyard.functions.columns import (
    bind,
    flatten_arrays,
    coalesce_empty,
    make_struct,
)
from gaugeyard.functions.times import from_nanos
from gaugeyard.sources.schemas import (
    KIND_FIELDS,
    KINDS,
    POINT_FIELDS,
    VALUES_ONLY,
    RequestProjection,
)

SERVICE_KEY = "service.name"
HOST_KEY = "host.name"

# The columns that order points by arrival.
ARRIVAL_COLUMNS = ("request_id", "resource_pos", "metric_pos", "point_pos")
ARRIVAL_TYPE = (
    "struct<request_id bigint, resource_pos int, metric_pos int, point_pos int>"
)


def unnest_entries(requests: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode resource entries into ``resource_pos``, ``resource_attrs``, ``service``, ``scopes``.

    Resource attributes with an empty value are dropped, so ``service`` is null or non-empty.
    In all ``unnest_*`` functions, ``keep_empty`` keeps rows with no items, padded with nulls.
    """
    entries = _unnest(
        requests, "resource_metrics", _entries_array(), "resource_pos", keep_empty
    )
    return entries.withColumn("service", col("resource_attrs")[SERVICE_KEY])


def require_service(entries: DataFrame) -> DataFrame:
    """Drop entries without a service name, since they cannot be routed to a database."""
    return entries.where(col("service").isNotNull())


def unnest_metrics(entries: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode metrics into ``metric_pos``, ``metric``, ``unit``, ``kind``, ``metadata``, ``sent``.

    Positions are numbered across all scopes of an entry. ``shadowed`` flags a metric whose name
    duplicates an earlier one in its entry, even if the earlier metric has no kind or points.
    """
    return _unnest(entries, "scopes", _metrics_array(), "metric_pos", keep_empty)


def deduplicate_metrics(metrics: DataFrame) -> DataFrame:
    """Deduplicate metrics by name within each entry, keeping the first."""
    return metrics.where(~col("shadowed"))


def unnest_points(
    metrics: DataFrame,
    detail: RequestProjection = VALUES_ONLY,
    int_as_zero: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode points of selected kinds into ``point_pos``, ``val``, ``point_ts``, ``point_attrs``.

    ``val`` is the value of a gauge or sum point, or the sum field for other kinds; 0 if missing.
    ``int_as_zero`` reads only doubles, as some exporters do. The fields listed in ``detail``
    become additional columns, null for kinds that lack them.
    """
    return _unnest(
        metrics, "sent", _points_array(detail, int_as_zero), "point_pos", keep_empty
    )


def flatten_points(
    requests: DataFrame, detail: RequestProjection = VALUES_ONLY
) -> DataFrame:
    """Return all points of the deduplicated metrics, including those without a service."""
    return unnest_points(
        deduplicate_metrics(unnest_metrics(unnest_entries(requests))), detail
    )


def extract_point_field(metric: Column, field_name: str) -> Column:
    """Extract one field from each point of a nested metric into a non-null array."""
    arrays_by_kind = (
        when(
            metric[kind].isNotNull(),
            coalesce(metric[kind]["data_points"][field_name], array()),
        )
        for kind in KINDS
    )
    return coalesce(*arrays_by_kind, array())


def _unnest(
    df: DataFrame, source_col: str, items: Column, position_col: str, outer: bool
) -> DataFrame:
    explode = posexplode_outer if outer else posexplode
    exploded_df = df.select("*", explode(items).alias(position_col, "item"))
    return exploded_df.select("*", "item.*").drop(source_col, "item")


@cache
def _entries_array() -> Column:
    return transform(
        "resource_metrics",
        lambda entry: struct(
            attribute_map(entry["resource"]["attributes"], drop_empty=True).alias(
                "resource_attrs"
            ),
            entry["scope_metrics"].alias("scopes"),
        ),
    )


@cache
def _metrics_array() -> Column:
    metrics = flatten_arrays(col("scopes.metrics"))

    def build_metric_structs(duplicate_flags: Column) -> Column:
        return transform(
            metrics,
            lambda metric, i: struct(
                coalesce_empty(metric["name"]).alias("metric"),
                duplicate_flags[i].alias("shadowed"),
                coalesce_empty(metric["unit"]).alias("unit"),
                coalesce(*(when(metric[k].isNotNull(), k) for k in KINDS)).alias(
                    "kind"
                ),
                attribute_map(metric["metadata"]).alias("metadata"),
                metric.alias("sent"),
            ),
        )

    return bind(_flag_duplicates(metrics["name"]), build_metric_structs)


def _flag_duplicates(names: Column) -> Column:
    """Flag names that duplicate an earlier one. Sorting keeps this fast for very large entries."""

    def build_flags(sorted_names: Column) -> Column:
        def flag_duplicate(item: Column, i: Column) -> Column:
            is_duplicate = item["name"].eqNullSafe(get(sorted_names, i - 1)["name"])
            return make_struct(place=item["place"], is_repeat=is_duplicate)

        return sort_array(transform(sorted_names, flag_duplicate))["is_repeat"]

    indexed_names = transform(
        names, lambda name, i: make_struct(name=coalesce_empty(name), place=i)
    )
    return bind(sort_array(indexed_names), build_flags)


@cache
def _points_array(detail: RequestProjection, int_as_zero: bool) -> Column:
    value_fields = (
        ("as_double", "sum") if int_as_zero else ("as_double", "as_int", "sum")
    )

    def normalize_points(kind: str) -> Column:
        kind_struct = col("sent")[kind]

        def get_field(point: Column, name: str) -> Column:
            if name in KIND_FIELDS[kind]:
                return kind_struct[name]
            return point[name] if name in POINT_FIELDS[kind] else lit(None)

        def build_point_struct(point: Column) -> Column:
            values = (get_field(point, name) for name in value_fields)
            return struct(
                coalesce(*values, lit(0.0)).alias("val"),
                from_nanos(point["time_unix_nano"]).alias("point_ts"),
                point["attributes"].alias("point_attrs"),
                *(get_field(point, name).alias(name) for name in detail.members),
            )

        return when(
            col("kind") == kind,
            transform(kind_struct["data_points"], build_point_struct),
        )

    return transform(
        coalesce(*map(normalize_points, detail.kinds)),
        lambda point: point.withField(
            "point_attrs", attribute_map(point["point_attrs"])
        ),
    )
