"""Span enrichment and deduplication shared by the trace reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from gaugeyard.functions.columns import coalesce_empty
from gaugeyard.functions.times import micros_between
from gaugeyard.operators.flatten import HOST_KEY, SERVICE_KEY

# Composite key of a span. Span ids are only unique within a trace.
SPAN_KEYS = ["trace_id", "span_id"]


def enrich_spans(spans_df: DataFrame) -> DataFrame:
    """Add ``service``, ``host``, ``span_name``, ``is_error`` and ``duration_us``.

    Negative durations become null, as does the empty ``parent_span_id`` of a root span.
    """
    duration = micros_between("ts", "end_ts")
    return spans_df.withColumns(
        {
            "parent_span_id": nullif("parent_span_id", lit("")),
            "service": coalesce_empty(col("resource_attrs")[SERVICE_KEY]),
            "host": coalesce_empty(col("resource_attrs")[HOST_KEY]),
            "span_name": coalesce_empty("name"),
            "is_error": col("status_code").eqNullSafe("ERROR"),
            "duration_us": when(duration >= 0, duration),
        }
    )


def deduplicate_spans(spans_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct enriched spans (keys and ``columns``). Resent spans are exact duplicates."""
    return enrich_spans(spans_df).select(*SPAN_KEYS, *columns).distinct()
