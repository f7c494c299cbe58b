"""Skew-resistant lag/lead, running aggregates and as-of joins over series of any length.

A plain window puts a whole series into one task, and one series can be a third of the data. These
operators split each series into slices by its order column. Nearly all work happens within the
slices; only a row or two per slice goes through a series-wide window, so the size of that window
depends on the range the series covers rather than its row count.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, struct, when
from pyspark.sql.types import TimestampType

from gaugeyard.functions.columns import ColumnLike, column, hash_prefixed_keys
from gaugeyard.functions.numbers import floor_div
from gaugeyard.functions.times import SECOND, to_micros, micros_between, period_index
from gaugeyard.operators.reuse import materialize

# A slice holds at most four million distinct timestamps, and a year about eight million slices, so
# task size stays bounded for both dense bursts and long histories.
SLICE_DURATION = 4 * SECOND
IDS_PER_SLICE = 2**16

# An aggregate function that can merge its partial results (sum, min or max), and its input column.
MergeableAggregate = tuple[Callable[[Column], Column], ColumnLike]


def with_lag_lead(
    rows: DataFrame, keys: Sequence[str], order_col: str, **shifts: tuple[str, int]
) -> DataFrame:
    """Add lag and lead columns: ``previous=("val", -1)`` adds the ``val`` of the previous row.

    ``order_col`` must be a non-null timestamp or integer column that is unique within each key.
    """
    offsets = [offset for _, offset in shifts.values()]
    max_lag = -min(0, *offsets)
    max_lead = max(0, *offsets)
    slice_window = _window(*keys, "_slice").orderBy(order_col)
    series_window = _window(*keys).orderBy(order_col)

    def build_shifted_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            alias: F.lead(name, offset).over(window)
            for alias, (name, offset) in shifts.items()
        }

    def is_near_boundary(from_start: int, from_end: int) -> Column:
        lag = F.lag(order_col, from_start)
        lead = F.lead(order_col, from_end)
        return lag.over(slice_window).isNull() | lead.over(slice_window).isNull()

    # _cut_off flags rows whose lag or lead may fall in another slice. _border flags those rows
    # plus the rows they read from.
    flagged_df = rows.withColumn("_slice", _slice_index(rows, order_col)).withColumns(
        {
            "_cut_off": is_near_boundary(max_lag, max_lead),
            "_border": is_near_boundary(max_lag + max_lead, max_lag + max_lead),
        }
    )
    interior_df = flagged_df.withColumns(build_shifted_columns(slice_window)).where(
        ~col("_cut_off")
    )
    boundary_df = (
        flagged_df.where("_border")
        .withColumns(build_shifted_columns(series_window))
        .where("_cut_off")
    )
    return interior_df.unionByName(boundary_df).drop("_slice", "_cut_off", "_border")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Add running aggregates up to and including each row, such as ``total=(F.sum, "val")``.

    ``order_col`` must be a non-null timestamp or integer column. Tied rows share a window frame.
    """
    input_cols = {name: column(value) for name, (_, value) in aggregates.items()}
    agg_exprs = {
        name: agg_func(col(name)) for name, (agg_func, _) in aggregates.items()
    }
    sliced_df = rows.withColumns(
        {"_slice": _slice_index(rows, order_col), **input_cols}
    )

    # Give each slice a carry-over row that sorts first and holds the aggregate of earlier slices.
    prior_slices_window = (
        _window(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(prior_slices_window) for name, expr in agg_exprs.items()}
        )
    )
    running_window = _window(*keys, "_slice").orderBy(asc_nulls_first(order_col))
    return (
        sliced_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .where(col(order_col).isNotNull())
        .drop("_slice")
    )


def asof_join(
    events: DataFrame, samples: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Add ``match`` to each event: the (ts, val) of the latest sample at or before its ``ts``.

    The match is null if that sample is older than ``tolerance``. Ties on ts are broken by the
    greatest val. Neither side may have a null ts.
    """
    candidates_df = samples.select(*keys, "ts", struct("ts", "val").alias("_offer"))
    timeline_df = materialize(
        events.unionByName(candidates_df, allowMissingColumns=True)
    )
    within_tolerance = micros_between("match.ts", "ts") <= to_micros(tolerance)
    return (
        with_running_aggregates(timeline_df, keys, "ts", match=(F.max, "_offer"))
        .where(col("_offer").isNull())
        .select(*events.columns, when(within_tolerance, col("match")).alias("match"))
    )


def _window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*hash_prefixed_keys(*keys))


def _slice_index(rows: DataFrame, order_col: str) -> Column:
    if isinstance(rows.schema[order_col].dataType, TimestampType):
        return period_index(order_col, SLICE_DURATION)
    return floor_div(col(order_col), IDS_PER_SLICE)
