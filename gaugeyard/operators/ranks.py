"""Compute exact percentiles for groups of any size."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    least,
    percentile_approx,
    struct,
    transform,
    when,
)

from gaugeyard.functions.columns import column
from gaugeyard.operators.ordered import MergeableAggregate
from gaugeyard.operators.skew import SKEW_THRESHOLD_ROWS, find_skewed_keys

# The sketch's relative rank error is at most 1/PERCENTILE_ACCURACY, well within the margin.
PERCENTILE_ACCURACY = 20_000
RANK_ERROR_MARGIN = 3 / PERCENTILE_ACCURACY


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Compute ``n_values``, the named percentiles of ``value`` and any ``aggregates`` per group.

    Uses the nearest-rank method: percentile p of n non-null values is at rank ceil(p * n / 100).
    ``rows`` is scanned up to three times, so materialize it if it is expensive to compute.

    Skewed groups avoid a full sort. A quantile sketch gives a narrow range guaranteed to contain
    each percentile. Values outside the ranges are snapped to the nearest range below, or to the
    lowest range if there is none. This preserves their order, so results stay exact, and lets
    partial aggregation reduce most of the group to a few counts before the shuffle.
    """
    ranges_df = broadcast(
        _estimate_skewed_group_ranges(
            rows, keys, value, percentiles.values(), skew_threshold
        )
    )
    counts_df = (
        rows.join(ranges_df, list(keys), "left")
        .groupBy(*keys, _snap_to_ranges(col(value), col("_ranges")).alias("_value"))
        .agg(
            count(value).alias("_n"),
            *(
                agg_func(column(source)).alias(name)
                for name, (agg_func, source) in aggregates.items()
            ),
        )
    )
    value_window = Window.partitionBy(*keys).orderBy("_value")
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = counts_df.withColumns(
        {
            "_rank": F.sum("_n").over(cumulative_window),
            "_total": F.sum("_n").over(group_window),
        }
    )

    def build_percentile_expr(percent: int) -> Column:
        return F.min(when(col("_rank") * 100 >= col("_total") * percent, col("_value")))

    return ranked_df.groupBy(*keys).agg(
        F.sum("_n").alias("n_values"),
        *(
            build_percentile_expr(percent).alias(name)
            for name, percent in percentiles.items()
        ),
        *(
            agg_func(col(name)).alias(name)
            for name, (agg_func, _) in aggregates.items()
        ),
    )


def _estimate_skewed_group_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Iterable[int],
    skew_threshold: int,
) -> DataFrame:
    probabilities = [
        min(max(p / 100 + offset, 0.0), 1.0)
        for p in percentiles
        for offset in (-RANK_ERROR_MARGIN, RANK_ERROR_MARGIN)
    ]
    bounds = percentile_approx(value, probabilities, PERCENTILE_ACCURACY)
    ranges = (
        struct(bounds[i].alias("low"), bounds[i + 1].alias("high"))
        for i in range(0, len(probabilities), 2)
    )
    skewed_df = rows.join(
        broadcast(find_skewed_keys(rows, keys, skew_threshold)), list(keys), "semi"
    )
    return skewed_df.groupBy(*keys).agg(array(*ranges).alias("_ranges"))


def _snap_to_ranges(value: Column, ranges: Column) -> Column:
    candidates = transform(
        ranges, lambda r: when(r["low"] <= value, least(value, r["high"]))
    )
    snapped_value = coalesce(array_max(candidates), array_min(ranges["low"]))
    return when(ranges.isNull() | value.isNull(), value).otherwise(snapped_value)
