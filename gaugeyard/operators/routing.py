"""Route metric points to target tables, derive their columns and validate their keys."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    lit,
    map_concat,
    map_keys,
    map_zip_with,
    struct,
    when,
)

from gaugeyard.operators.flatten import (
    ARRIVAL_COLUMNS,
    deduplicate_metrics,
    require_service,
    unnest_entries,
    unnest_metrics,
    unnest_points,
)
from gaugeyard.sources.schemas import VALUES_ONLY, RequestProjection

DATABASE_PREFIX = "metrics_"

# Key columns that identify a metric table. Adding the tags, as a label, identifies a series.
TABLE_KEYS = ["db", "metric"]
SERIES_KEYS = [*TABLE_KEYS, "tags"]

# Columns present in every metric table, in sorted order. Tags and fields cannot use these names.
RESERVED_KEYS = ("ts", "val")


def route_points(points_df: DataFrame) -> DataFrame:
    """Add the storage columns ``db``, ``ts``, ``tags``, ``fields`` and ``arrival`` to each point.

    The service determines the database and the metric determines the table. ``ts`` is the write
    time, not the event time. Tags are the resource attributes, overridden by point attributes;
    fields are the metric's metadata. Points with invalid keys get a ``reason`` and ``bad_key``.
    """
    return points_df.withColumns(_routing_columns())


@cache
def _routing_columns() -> dict[str, Column]:
    resource_keys = map_keys("resource_attrs")
    point_keys = map_keys("point_attrs")
    merged_attrs = map_zip_with(
        "resource_attrs",
        "point_attrs",
        lambda _, resource_value, point_value: coalesce(point_value, resource_value),
    )
    tags = when(arrays_overlap(resource_keys, point_keys), merged_attrs).otherwise(
        map_concat("resource_attrs", "point_attrs")
    )
    return {
        "db": concat(lit(DATABASE_PREFIX), "service"),
        "ts": col("received_at"),
        "tags": tags,
        "fields": col("metadata"),
        "arrival": struct(*ARRIVAL_COLUMNS),
        **validate_keys(concat(resource_keys, point_keys), map_keys("metadata")),
    }


def validate_keys(tag_keys: Column, field_keys: Column) -> dict[str, Column]:
    """Flag reserved or conflicting keys with a ``reason`` and the smallest such ``bad_key``."""
    reserved_key = coalesce(
        *(
            when(array_contains(tag_keys, key) | array_contains(field_keys, key), key)
            for key in RESERVED_KEYS
        )
    )
    has_conflict = arrays_overlap(tag_keys, field_keys)
    conflicting_key = when(
        has_conflict, array_min(array_intersect(tag_keys, field_keys))
    )
    return {
        "reason": when(reserved_key.isNotNull(), "reserved_key").when(
            has_conflict, "tag_field_clash"
        ),
        "bad_key": coalesce(reserved_key, conflicting_key),
    }


def get_candidate_points(
    requests_df: DataFrame,
    projection: RequestProjection = VALUES_ONLY,
    int_as_zero: bool = False,
) -> DataFrame:
    """Return the routed points that a load either stores or rejects."""
    metrics_df = deduplicate_metrics(
        unnest_metrics(require_service(unnest_entries(requests_df)))
    )
    return route_points(unnest_points(metrics_df, projection, int_as_zero))


def get_accepted_points(
    requests_df: DataFrame, projection: RequestProjection = VALUES_ONLY
) -> DataFrame:
    """Return the routed points that pass validation under the default load rules."""
    return get_candidate_points(requests_df, projection).where(col("reason").isNull())


def classify_points(requests_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return all input points, with a ``reason`` for those a load rejects or silently drops."""
    metrics_df = unnest_metrics(unnest_entries(requests_df, keep_empty), keep_empty)
    drop_reason = when(col("shadowed"), "shadowed").when(
        col("service").isNull(), "no_service"
    )
    return route_points(unnest_points(metrics_df, keep_empty=keep_empty)).withColumns(
        {
            "reason": coalesce(drop_reason, "reason"),
            "bad_key": when(drop_reason.isNull(), col("bad_key")),
        }
    )


def pivot_to_wide(points_df: DataFrame, column_to_key: Mapping[str, str]) -> DataFrame:
    """Select ``db``, ``ts``, ``val`` and one column per mapped tag or field ('' if missing)."""
    pivoted_columns = (
        coalesce(col("tags")[key], col("fields")[key], lit("")).alias(name)
        for name, key in column_to_key.items()
    )
    return points_df.select("db", "ts", "val", *pivoted_columns)
