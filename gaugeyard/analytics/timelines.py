"""Time series reports: resampling, gap detection, usage ratios, alerts and time-weighted means."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from gaugeyard.functions.columns import hash_prefixed_keys
from gaugeyard.functions.labels import as_label
from gaugeyard.functions.numbers import floor_div, is_finite
from gaugeyard.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
)
from gaugeyard.operators.ordered import (
    asof_join,
    with_lag_lead,
    with_running_aggregates,
)
from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.routing import SERIES_KEYS
from gaugeyard.operators.series import (
    SERIES_ID_COLUMNS,
    aggregate_by_series,
    get_samples,
    series_id,
    get_series_names,
)
from gaugeyard.operators.skew import salted_join


def resample(
    points: DataFrame, step: timedelta = 30 * MINUTE, max_age: timedelta = HOUR
) -> DataFrame:
    """Resample each series to a regular grid, where its latest sample is under ``max_age`` old.

    ``carried_val`` forward-fills that sample. ``interpolated_val`` interpolates linearly to the
    next sample, if it follows within ``max_age``. Only the first and last sample of each step
    matter, so the window sees at most one row per series and step regardless of the sample rate.
    Samples are sorted by series id; the long series names are joined only after the last sort.
    """
    bucket_index = floor_div(
        unix_micros("ts") + (to_micros(step) - 1), to_micros(step)
    ).alias("cell_no")
    valid_points = points.where(is_finite("val"))
    buckets = (
        valid_points.select(*series_id(), bucket_index, "ts", "val")
        .groupBy(*SERIES_ID_COLUMNS, "cell_no")
        .agg(
            F.min(struct("ts", (-col("val")).alias("negated"))).alias("first"),
            F.max(struct("ts", "val")).alias("last"),
        )
    )
    next_sample = lead("first").over(
        Window.partitionBy(*SERIES_ID_COLUMNS).orderBy("cell_no")
    )
    grid_indices = sequence("cell_no", col("cell_no") + max_age // step)
    age_us = micros_between("last.ts", "grid_ts")
    gap_us = micros_between("last.ts", "next.ts")
    value = col("last.val")
    next_value = -col("next.negated")
    interpolated = when(age_us == 0, value).when(
        gap_us <= to_micros(max_age), value + (next_value - value) * (age_us / gap_us)
    )
    return (
        buckets.withColumn("next", next_sample)
        .join(get_series_names(valid_points).hint("merge"), SERIES_ID_COLUMNS)
        .withColumn("grid_no", explode(grid_indices))
        .withColumn("grid_ts", timestamp_micros(col("grid_no") * to_micros(step)))
        .where(age_us < to_micros(max_age))
        .where(col("next").isNull() | (col("next.ts") > col("grid_ts")))
        .select(
            *SERIES_KEYS,
            "grid_ts",
            value.alias("carried_val"),
            interpolated.alias("interpolated_val")
        )
    )


def find_gaps(
    points: DataFrame, now: datetime, gap_threshold: timedelta = 40 * MINUTE
) -> DataFrame:
    """Find gaps over ``gap_threshold`` per series. A gap still open at ``now`` has no ``gap_end``.

    No gap fits inside a period of that length, so only its first and last samples are compared.
    """
    period = period_index("ts", gap_threshold).alias("period_no")
    periods = aggregate_by_series(
        points, period, first_ts=(F.min, "ts"), gap_start=(F.max, "ts")
    )
    gap_end = lead("first_ts").over(_series_window("period_no"))
    return (
        periods.select(*SERIES_KEYS, "gap_start", gap_end.alias("gap_end"))
        .withColumn(
            "gap_us", micros_between("gap_start", coalesce("gap_end", lit(now)))
        )
        .where(col("gap_us") > to_micros(gap_threshold))
    )


def join_usage_to_limits(
    usage: DataFrame, limits: DataFrame, max_age: timedelta = 2 * HOUR
) -> DataFrame:
    """As-of join usage samples to the latest limit by service and tags, and compute their ratio."""
    usage_samples, limit_samples = (
        get_samples(points, "db", as_label("tags")) for points in (usage, limits)
    )
    joined = asof_join(usage_samples, limit_samples, ["db", "tags"], max_age)
    limit = col("match.val")
    return joined.select(
        "db",
        "tags",
        "ts",
        col("val").alias("usage_val"),
        col("match.ts").alias("limit_ts"),
        limit.alias("limit_val"),
        when(limit > 0, col("val") / limit).alias("usage_ratio"),
    )


def find_alert_episodes(
    points: DataFrame,
    thresholds: Mapping[str, float],
    min_samples: int = 3,
    max_gap: timedelta = 40 * MINUTE,
) -> DataFrame:
    """Find episodes of at least ``min_samples`` consecutive samples above their metric's threshold.

    An episode ends at a sample at or below the threshold, or at a gap longer than ``max_gap``.
    The alert fires on the sample that brings the episode to ``min_samples``.
    """
    monitored_points = points.where(col("metric").isin(*thresholds))
    threshold_map = map_from_arrays(
        lit(list(thresholds)), lit(list(thresholds.values()))
    )
    threshold = col("threshold")
    samples = with_lag_lead(
        get_samples(
            monitored_points,
            *series_id(),
            threshold_map[col("metric")].alias("threshold")
        ),
        SERIES_ID_COLUMNS,
        "ts",
        before_ts=("ts", -1),
        before_val=("val", -1),
        would_fire=("ts", min_samples - 1),
    )
    within_max_gap = micros_between("before_ts", "ts") <= to_micros(max_gap)
    episode_start = when(
        within_max_gap & (col("before_val") > threshold), None
    ).otherwise(col("ts"))
    breaches = samples.where(col("val") > threshold).select(
        *SERIES_ID_COLUMNS, "ts", "val", "would_fire", episode_start.alias("opens")
    )
    episodes = materialize(
        with_running_aggregates(
            materialize(breaches), SERIES_ID_COLUMNS, "ts", start_ts=(F.max, "opens")
        )
        .groupBy(*SERIES_ID_COLUMNS, "start_ts")
        .agg(
            F.min("would_fire").alias("fired_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_samples"),
            F.max("val").alias("peak_val"),
        )
        .where(col("n_samples") >= min_samples)
    )
    named_episodes = salted_join(
        episodes,
        get_series_names(monitored_points),
        SERIES_ID_COLUMNS,
        spread_by="start_ts",
    )
    return named_episodes.select(
        *SERIES_KEYS, "start_ts", "fired_ts", "end_ts", "n_samples", "peak_val"
    )


def compute_time_weighted_means(
    readings: DataFrame, max_hold: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute the covered duration and time-weighted mean of readings per sensor and hour.

    Each reading is carried forward until the sensor's next one, for at most ``max_hold``.
    """
    valid_readings = (
        readings.where(col("sid").isNotNull() & is_finite("value"))
        .groupBy("sid", "ts")
        .agg(F.max("value").cast("double").alias("value"))
    )
    hour_us = to_micros(HOUR)
    start_us = unix_micros("ts")
    end_us = least(unix_micros("next_ts"), start_us + to_micros(max_hold))
    hour_indices = sequence(
        floor_div(start_us, hour_us), floor_div(end_us - 1, hour_us)
    )
    hour_start_us = col("hour_no") * hour_us
    overlap_us = least(end_us, hour_start_us + hour_us) - greatest(
        start_us, hour_start_us
    )
    return (
        with_lag_lead(valid_readings, ["sid"], "ts", next_ts=("ts", 1))
        .withColumn("hour_no", explode(hour_indices))
        .groupBy("sid", timestamp_micros(hour_start_us).alias("hour_start"))
        .agg(
            F.sum(overlap_us).alias("covered_us"),
            (F.sum(overlap_us * col("value")) / F.sum(overlap_us)).alias("avg_value"),
        )
    )


def _series_window(period_col: str) -> WindowSpec:
    """Build a per-series window. Expects one row per period, so the time range bounds its size."""
    return Window.partitionBy(*hash_prefixed_keys(*SERIES_KEYS)).orderBy(period_col)
