"""Traverse the ancestors of every span, supporting arbitrary depth and cycles.

Both strategies use pointer jumping, so depth d takes about log2(d) iterations. A normal-sized
trace is traversed within one task after a single shuffle. A larger trace is never collected into
one task: it is traversed by iterative self-joins, materializing one table per iteration.
"""

import math
import sys
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from gaugeyard.functions.columns import coalesce_zero
from gaugeyard.operators.bounded import broadcast_if_small
from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.skew import salted_join
from gaugeyard.operators.spans import SPAN_KEYS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPANS_PER_TASK = 50_000


def with_ancestry(
    spans: DataFrame, gather: str | None = None, spans_per_task: int = SPANS_PER_TASK
) -> DataFrame:
    """Add columns describing each span's ancestor path, which ends at a root or a missing parent.

    ``spans`` has one row per span, with a null ``parent_span_id`` for roots. The added columns are
    ``top_span_id`` (the path's last span; null if it enters a cycle), ``rooted`` (whether it ends
    at a root), ``n_walked`` (its distinct span count, including the span itself) and ``gathered``
    (the distinct values of the string column ``gather`` along the path, or null if not given).
    """
    spans = materialize(spans)
    trace_sizes = spans.groupBy("trace_id").count()
    n_spans, max_trace_size = trace_sizes.agg(
        coalesce_zero(F.sum("count")), coalesce_zero(F.max("count"))
    ).first()
    parallelism = spans.sparkSession.sparkContext.defaultParallelism
    n_groups = max(n_spans // spans_per_task, 4 * parallelism)
    if max_trace_size <= spans_per_task:
        return _walk_in_tasks(spans, gather, n_groups)
    large_traces = broadcast_if_small(
        materialize(trace_sizes.where(col("count") > spans_per_task))
    )
    return _walk_in_tasks(
        spans.join(large_traces, "trace_id", "anti"), gather, n_groups
    ).unionByName(_walk_by_joins(spans.join(large_traces, "trace_id", "semi"), gather))


def _walk_in_tasks(spans: DataFrame, gather: str | None, n_groups: int) -> DataFrame:
    def walk_group(table: pa.Table) -> pa.Table:
        return _walk_traces(table.drop_columns("_group"), gather)

    ancestry_schema = (
        "top_span_id string, rooted boolean, n_walked bigint, gathered array<string>"
    )
    bucketed_df = spans.withColumn("_group", pmod(xxhash64("trace_id"), lit(n_groups)))
    return bucketed_df.groupBy("_group").applyInArrow(
        walk_group, f"{spans.schema.toDDL()}, {ancestry_schema}"
    )


def _walk_traces(spans: pa.Table, gather: str | None) -> pa.Table:
    """Traverse complete traces. Topmost spans get a self-loop, so every path ends in a cycle."""
    trace_codes = (
        spans["trace_id"].combine_chunks().dictionary_encode().indices.cast(pa.string())
    )
    span_keys, parent_keys = (
        pc.binary_join_element_wise(trace_codes, spans[name].cast(pa.string()), ":")
        for name in ("span_id", "parent_span_id")
    )
    parent_idx = pc.index_in(parent_keys, value_set=span_keys).fill_null(-1).to_numpy()
    span_idx = np.arange(len(parent_idx))
    next_idx = np.where(parent_idx < 0, span_idx, parent_idx)

    cycle_id, end_idx = _aggregate_along_paths(next_idx, span_idx, np.minimum)
    in_cycle = np.isin(span_idx, end_idx)
    n_before_cycle, _ = _aggregate_along_paths(
        next_idx, (~in_cycle).astype(np.int64), np.add
    )
    columns = {
        "top_span_id": spans["span_id"].take(
            pa.array(end_idx, mask=parent_idx[end_idx] >= 0)
        ),
        "rooted": spans["parent_span_id"].take(end_idx).is_null(),
        "n_walked": n_before_cycle + np.bincount(cycle_id[in_cycle])[cycle_id[end_idx]],
        "gathered": pa.nulls(len(parent_idx), pa.list_(pa.string())),
    }
    if gather:
        columns["gathered"] = _collect_distinct_along_paths(
            next_idx, spans[gather].combine_chunks()
        )
    return pa.table(dict(zip(spans.column_names, spans.columns, strict=True)) | columns)


def _collect_distinct_along_paths(next_idx: np.ndarray, values: pa.Array) -> pa.Array:
    """Collect the distinct values along each path, using bitsets of 64 values at a time."""
    encoded = values.cast(pa.string()).dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy().astype(np.uint64)
    span_code_pairs = []
    for word_idx in range(math.ceil(len(encoded.dictionary) / 64)):
        bitmask = (codes // 64 == word_idx).astype(np.uint64) << (codes % 64)
        bitsets = (
            _aggregate_along_paths(next_idx, bitmask, np.bitwise_or)[0]
            .astype("<u8")
            .view(np.uint8)
        )
        span_idx, bit_idx = np.divmod(
            np.flatnonzero(np.unpackbits(bitsets, bitorder="little")), 64
        )
        span_code_pairs.append([span_idx, 64 * word_idx + bit_idx])
    span_idx, path_codes = np.hstack(span_code_pairs)
    order = np.argsort(span_idx, kind="stable")
    offsets = pa.array(
        np.searchsorted(span_idx[order], np.arange(len(next_idx) + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, encoded.dictionary.take(path_codes[order]))


def _aggregate_along_paths(
    next_idx: np.ndarray, values: np.ndarray, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's aggregated value and the index of a span in its terminal cycle."""
    for _ in range(len(next_idx).bit_length()):
        values = combine(values, values[next_idx])
        old_next_idx = next_idx
        next_idx = next_idx[next_idx]
        if np.array_equal(next_idx, old_next_idx):
            break
    return values, next_idx


def _walk_by_joins(spans: DataFrame, gather: str | None) -> DataFrame:
    initial_paths = spans.select(
        *SPAN_KEYS,
        col("parent_span_id").alias("next_id"),
        col("span_id").alias("last_id"),
        col("span_id").alias("least_id"),
        col("parent_span_id").isNull().alias("rooted"),
        lit(1).cast("bigint").alias("n_walked"),
        (array(gather) if gather else lit(None).cast("array<string>")).alias(
            "gathered"
        ),
    )
    paths = _extend_walks(initial_paths)
    cyclic_paths = paths.where(col("next_id").isNotNull())
    resolved_paths = paths.where(col("next_id").isNull()).withColumn(
        "top_span_id", col("last_id")
    )
    if not cyclic_paths.isEmpty():
        resolved_paths = resolved_paths.unionByName(
            _measure_cycles(initial_paths, cyclic_paths), allowMissingColumns=True
        )
    return spans.join(
        resolved_paths.select(
            *SPAN_KEYS, "top_span_id", "rooted", "n_walked", "gathered"
        ),
        SPAN_KEYS,
    )


def _extend_walks(initial_paths: DataFrame) -> DataFrame:
    """Extend each active path with its next span's path until all have terminated or cycled.

    If no path terminates in an iteration, all active paths lead into cycles. Each has visited all
    of its spans once the path length reaches the number of active paths.
    """
    frontier = materialize(initial_paths)
    finished_dfs = []
    path_length = 1
    prev_n_active = None
    while True:
        paths = reduce(DataFrame.unionByName, [*finished_dfs, frontier])
        active_paths = frontier.where(col("next_id").isNotNull())
        n_active = active_paths.count()
        if n_active == 0 or (n_active == prev_n_active and path_length >= n_active):
            return paths
        next_paths = paths.select(
            "trace_id",
            col("span_id").alias("next_id"),
            struct(*initial_paths.columns[2:]).alias("on"),
        )
        extended_paths = salted_join(
            active_paths, next_paths, ["trace_id", "next_id"], "span_id", "left"
        ).select(
            *SPAN_KEYS,
            "on.next_id",
            coalesce("on.last_id", "last_id").alias("last_id"),
            least("on.least_id", "least_id").alias("least_id"),
            coalesce("on.rooted", "rooted").alias("rooted"),
            (col("n_walked") + coalesce_zero("on.n_walked")).alias("n_walked"),
            coalesce(array_union("gathered", "on.gathered"), "gathered").alias(
                "gathered"
            ),
        )
        finished_dfs.append(frontier.where(col("next_id").isNull()))
        frontier = materialize(extended_paths)
        path_length = 2 * path_length
        prev_n_active = n_active


def _measure_cycles(initial_paths: DataFrame, cyclic_paths: DataFrame) -> DataFrame:
    """Count the distinct spans on each cyclic path: those before the cycle plus those in it."""
    endpoints = cyclic_paths.select(
        "trace_id", col("last_id").alias("span_id")
    ).distinct()
    cycle_spans = cyclic_paths.join(endpoints, SPAN_KEYS).select(
        *SPAN_KEYS, col("least_id").alias("loop_id")
    )
    cycle_sizes = cycle_spans.groupBy(
        "trace_id", col("loop_id").alias("last_id")
    ).count()

    # Traverse again, this time stopping at the cycle's entry point and recording the cycle id.
    outside_cycle = col("loop_id").isNull()
    cycle_break_cols = {
        "next_id": when(outside_cycle, col("next_id")),
        "last_id": coalesce("loop_id", "last_id"),
        "n_walked": outside_cycle.cast("bigint"),
    }
    acyclic_paths = (
        initial_paths.join(cyclic_paths, SPAN_KEYS, "semi")
        .join(cycle_spans, SPAN_KEYS, "left")
        .withColumns(cycle_break_cols)
    )
    paths_to_cycle = _extend_walks(acyclic_paths.drop("loop_id"))
    path_lengths = salted_join(
        paths_to_cycle, cycle_sizes, ["trace_id", "last_id"], "span_id"
    ).select(*SPAN_KEYS, (col("n_walked") + col("count")).alias("n_walked"))
    return cyclic_paths.drop("n_walked").join(path_lengths, SPAN_KEYS)
