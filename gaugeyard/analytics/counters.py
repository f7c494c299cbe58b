"""Increases, rates and running totals of counters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from gaugeyard.functions.columns import coalesce_empty, coalesce_zero
from gaugeyard.functions.labels import as_label
from gaugeyard.functions.numbers import is_finite
from gaugeyard.functions.times import (
    HOUR,
    SECOND,
    hour_start,
    to_micros,
    micros_between,
    period_index,
)
from gaugeyard.operators.ordered import with_lag_lead, with_running_aggregates
from gaugeyard.operators.routing import SERIES_KEYS, get_accepted_points
from gaugeyard.operators.series import (
    SERIES_ID_COLUMNS,
    get_latest_by_arrival,
    get_samples,
    series_id,
)
from gaugeyard.sources.schemas import CUMULATIVE, DELTA, RequestProjection

COUNTER_DETAIL = RequestProjection(
    kinds=("sum",),
    members=(
        "aggregation_temporality",
        "is_monotonic",
        "start_time_unix_nano",
        "as_double",
        "as_int",
    ),
)
STATUS_KEY = "http.status_code"


def compute_hourly_rates(requests: DataFrame) -> DataFrame:
    """Compute the increase and per-second rate of cumulative counters per series and hour.

    A drop in value or a change in start time between consecutive points is a counter reset. The
    counter restarted from 0, so the later value is the full increase. Nothing is extrapolated.
    """
    is_cumulative_counter = (col("aggregation_temporality") == CUMULATIVE) & col(
        "is_monotonic"
    )
    intervals = with_lag_lead(
        _get_counter_points(requests, is_cumulative_counter),
        SERIES_KEYS,
        "point_ts",
        from_ts=("point_ts", -1),
        from_val=("val", -1),
        from_start=("started", -1),
    ).where(col("from_ts").isNotNull())
    is_reset = (col("val") < col("from_val")) | (col("started") != col("from_start"))
    increase = F.sum(col("val") - when(is_reset, 0).otherwise(col("from_val")))
    elapsed_seconds = F.sum(micros_between("from_ts", "point_ts")) / to_micros(SECOND)
    return intervals.groupBy(*SERIES_KEYS, hour_start("point_ts")).agg(
        count("*").alias("n_steps"),
        count_if(is_reset).alias("n_resets"),
        increase.alias("increase"),
        (increase / elapsed_seconds).alias("rate"),
    )


def compute_running_totals(requests: DataFrame) -> DataFrame:
    """Compute the running total of each delta counter in event-time order."""
    deltas = _get_counter_points(requests, col("aggregation_temporality") == DELTA)
    totals = with_running_aggregates(
        deltas, SERIES_KEYS, "point_ts", running_val=(F.sum, "val")
    )
    return totals.select(
        *SERIES_KEYS, "point_ts", col("val").alias("delta_val"), "running_val"
    )


def compute_error_budget_burn(
    points: DataFrame, budget: float = 0.001, hours: int = 6
) -> DataFrame:
    """Compute the 5xx error ratio per service and hour from stored request counters.

    ``burn`` is the error ratio over the trailing ``hours`` clock hours divided by ``budget``.
    """
    is_error = coalesce_empty(col("tags")[STATUS_KEY]).startswith("5").alias("is_error")
    samples = get_samples(points.where(col("val") >= 0), *series_id(), "db", is_error)
    lagged = with_lag_lead(samples, SERIES_ID_COLUMNS, "ts", before=("val", -1))
    increase = col("val") - when(col("val") < col("before"), 0).otherwise(col("before"))
    hourly = (
        lagged.where(col("before").isNotNull())
        .groupBy("db", hour_start("ts"))
        .agg(
            F.sum(increase).alias("total_increase"),
            F.sum(when(col("is_error"), increase).otherwise(0)).alias("error_increase"),
        )
    )
    service_window = Window.partitionBy("db").orderBy(period_index("hour_start", HOUR))
    trailing_window = service_window.rangeBetween(1 - hours, Window.currentRow)
    errors, total = (
        F.sum(name).over(trailing_window)
        for name in ("error_increase", "total_increase")
    )
    return hourly.withColumns(
        {
            "error_ratio": try_divide("error_increase", "total_increase"),
            "burn": try_divide(errors, total) / budget,
        }
    )


def _get_counter_points(requests: DataFrame, condition: Column) -> DataFrame:
    """Return valid counter points, deduplicated by series and event time so retries count once."""
    has_value = (col("as_double").isNotNull() | col("as_int").isNotNull()) & is_finite(
        "val"
    )
    points = (
        get_accepted_points(requests, COUNTER_DETAIL)
        .where(condition & has_value & col("point_ts").isNotNull())
        .withColumns(
            {"tags": as_label("tags"), "started": coalesce_zero("start_time_unix_nano")}
        )
    )
    return get_latest_by_arrival(points, [*SERIES_KEYS, "point_ts"], "val", "started")
