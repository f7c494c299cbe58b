"""Time-series models: daily seasonality, anomaly detection, trends and load profile clustering."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    log2,
    map_from_entries,
    map_values,
    pmod,
    regr_slope,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from gaugeyard.functions.columns import (
    ColumnLike,
    bind,
    hash_prefixed_keys,
    coalesce_zero,
)
from gaugeyard.functions.numbers import is_finite
from gaugeyard.functions.times import (
    DAY,
    HOUR,
    hour_of_day,
    hour_start,
    to_micros,
    micros_between,
)
from gaugeyard.operators.ordered import with_lag_lead
from gaugeyard.operators.ranks import exact_percentiles
from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.routing import SERIES_KEYS
from gaugeyard.operators.series import (
    SERIES_ID_COLUMNS,
    count_aggregate,
    aggregate_by_series,
    get_samples,
    series_id,
    get_series_names,
)
from gaugeyard.operators.skew import salted_join
from gaugeyard.store.group import TableLayout, TableGroup

HOURS_PER_DAY = 24
PROFILES_PER_TASK = 200_000

# Values are summed as decimals in units of 2^(16 k). LEAST_UNIT is the smallest k for which the
# unit is representable as a double.
UNIT_BITS, LEAST_UNIT = 16, -67

BASELINES = TableLayout(
    "seasonal_baselines",
    """db string, metric string, tags string, hour_of_day int, expected_val double, spread double,
       id_high bigint, id_low bigint""",
)
_BASELINE_KEYS = [*SERIES_ID_COLUMNS, "hour_of_day"]
CLUSTER_PROFILES = TableLayout(
    "cluster_profiles", "cluster_no int, n_series bigint, mean array<double>"
)


def forecast_hourly_means(
    points: DataFrame, start: datetime, n_hours: int = 12, min_hours: int = 48
) -> DataFrame:
    """Forecast hourly means per series from the rows before ``start``, which must be hour-aligned.

    The forecast is the series' mean for that hour of day, smoothed with the adjacent hours at half
    weight. ``baseline_val`` (the overall mean) and ``actual_val`` are included for evaluation.
    """
    if not 1 <= n_hours <= HOURS_PER_DAY:
        raise ValueError(f"n_hours must be from 1 to {HOURS_PER_DAY}, not {n_hours}")
    hourly_means = _compute_means_by_hour_of_day(
        points.where(is_finite("val") & (col("ts") < start + n_hours * HOUR)), start
    )
    hour_entries = collect_list(struct("hour", struct("n", "mean", "actual")))
    daily_profiles = hourly_means.groupBy(*SERIES_KEYS).agg(
        F.sum("n_hours").alias("n_hours"),
        (F.sum("total") / F.sum("n")).alias("baseline_val"),
        map_from_entries(sort_array(hour_entries)).alias("day"),
    )

    def get_hour_stats(offset: int) -> Column:
        return col("day")[pmod(hour_of_day("hour_start") + offset, lit(HOURS_PER_DAY))]

    forecast = coalesce(
        _pooled_mean(
            array(
                get_hour_stats(-1),
                get_hour_stats(0),
                get_hour_stats(0),
                get_hour_stats(1),
            )
        ),
        _pooled_mean(map_values("day")),
    )
    return (
        daily_profiles.where(col("n_hours") >= min_hours)
        .withColumn(
            "hour_start", explode(lit([start + i * HOUR for i in range(n_hours)]))
        )
        .select(
            *SERIES_KEYS,
            "hour_start",
            "baseline_val",
            get_hour_stats(0)["actual"].alias("actual_val"),
            forecast.alias("forecast_val"),
        )
    )


def fit_baselines(
    tables: TableGroup, points: DataFrame, min_samples: int = 100
) -> None:
    """Save each series' hour-of-day medians and its median absolute deviation (MAD) from them."""
    history = materialize(_get_samples_with_hour(points))
    medians = exact_percentiles(history, _BASELINE_KEYS, "val", {"expected_val": 50})
    expected_values = materialize(medians.drop("n_values"))
    deviations = salted_join(
        history, expected_values, _BASELINE_KEYS, spread_by="ts"
    ).select(
        *SERIES_ID_COLUMNS, F.abs(col("val") - col("expected_val")).alias("deviation")
    )
    spreads = exact_percentiles(
        materialize(deviations), SERIES_ID_COLUMNS, "deviation", {"spread": 50}
    )
    eligible_series = spreads.where(col("n_values") >= min_samples).join(
        get_series_names(points), SERIES_ID_COLUMNS
    )
    tables.replace(
        BASELINES,
        tables.segments(BASELINES),
        expected_values.join(eligible_series, SERIES_ID_COLUMNS),
    )


def find_anomalies(
    tables: TableGroup, points: DataFrame, max_score: float = 6.0
) -> DataFrame:
    """Return samples that deviate from their saved baseline by more than ``max_score`` MADs."""
    baselines = tables.read(BASELINES).where(col("spread") > 0)
    return (
        salted_join(
            materialize(_get_samples_with_hour(points)),
            baselines,
            _BASELINE_KEYS,
            spread_by="ts",
        )
        .withColumn("score", try_divide(col("val") - col("expected_val"), "spread"))
        .where(F.abs("score") > max_score)
        .select(*SERIES_KEYS, "ts", "val", "expected_val", "spread", "score")
    )


def forecast_growth_since_restart(
    points: DataFrame,
    now: datetime,
    horizon: timedelta = DAY,
    restart_ratio: float = 0.8,
    min_samples: int = 12,
) -> DataFrame:
    """Fit a linear trend per series since its last restart and extrapolate to ``now + horizon``.

    A sample below ``restart_ratio`` times the previous sample marks a restart.
    """
    samples = get_samples(points.where(col("ts") < now), *series_id())
    lagged = with_lag_lead(samples, SERIES_ID_COLUMNS, "ts", before=("val", -1))
    is_run_start = coalesce(col("val") < restart_ratio * col("before"), lit(True))
    history = materialize(
        lagged.select(*SERIES_ID_COLUMNS, "ts", "val", is_run_start.alias("begins"))
    )
    latest_starts = (
        history.where("begins")
        .groupBy(*SERIES_ID_COLUMNS)
        .agg(F.max("ts").alias("since_ts"))
    )
    offset_hours = micros_between(lit(now + horizon), "ts") / to_micros(HOUR)
    slope = when(F.min("val") == F.max("val"), 0.0).otherwise(
        regr_slope("val", offset_hours)
    )
    return (
        salted_join(history, latest_starts, SERIES_ID_COLUMNS, spread_by="ts")
        .where(col("ts") >= col("since_ts"))
        .groupBy(*SERIES_ID_COLUMNS, "since_ts")
        .agg(
            count("*").alias("n_samples"),
            slope.alias("slope_per_hour"),
            (avg("val") - slope * avg(offset_hours)).alias("projected_val"),
        )
        .where(col("n_samples") >= min_samples)
        .join(get_series_names(points), SERIES_ID_COLUMNS)
        .select(
            *SERIES_KEYS, "since_ts", "n_samples", "slope_per_hour", "projected_val"
        )
    )


def cluster_profiles(
    tables: TableGroup, points: DataFrame, n_clusters: int = 4
) -> DataFrame:
    """Cluster series by daily profile with k-means and save each cluster's centroid.

    A profile is a series' 24 hour-of-day means normalized by their average, ``mean_load``, so
    small and large hosts with the same daily pattern fall into the same cluster.
    """
    profiles = materialize(_build_daily_profiles(points))
    assignments = materialize(_assign_clusters(profiles, n_clusters))
    centroids = assignments.groupBy("cluster_no").agg(
        count("*").alias("n_series"),
        array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY))).alias(
            "mean"
        ),
    )
    tables.replace(CLUSTER_PROFILES, tables.segments(CLUSTER_PROFILES), centroids)
    squared_diffs = zip_with("profile", "mean", lambda value, mean: (value - mean) ** 2)
    # Safe to broadcast: the saved table has one row per cluster.
    return assignments.join(
        broadcast(tables.read(CLUSTER_PROFILES)), "cluster_no"
    ).select(
        *SERIES_KEYS,
        "mean_load",
        "cluster_no",
        sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def _get_samples_with_hour(points: DataFrame) -> DataFrame:
    return get_samples(points, *series_id()).withColumn(
        "hour_of_day", hour_of_day("ts")
    )


def _build_daily_profiles(points: DataFrame) -> DataFrame:
    finite_points = points.where(is_finite("val"))
    hourly = aggregate_by_series(
        finite_points,
        hour_of_day("ts").alias("hour"),
        total=(F.sum, "val"),
        n=count_aggregate(),
    )
    hourly_mean = (col("total") / col("n")).alias("mean")
    return (
        hourly.groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list(struct("hour", hourly_mean))).alias("day"))
        .withColumn("mean_load", _array_sum("day.mean") / HOURS_PER_DAY)
        .where((size("day") == HOURS_PER_DAY) & (col("mean_load") > 0))
        .withColumn(
            "profile", transform("day.mean", lambda mean: mean / col("mean_load"))
        )
        .drop("day")
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    n_profiles, n_distinct = profiles.agg(count("*"), count_distinct("profile")).first()
    n_clusters = min(n_clusters, n_distinct)
    if n_clusters < 2:
        return profiles.withColumn("cluster_no", lit(0))
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    # Seeded initialization samples rows by position, so reproducible results require
    # deterministic partitioning and row order.
    n_partitions = n_profiles // PROFILES_PER_TASK + 1
    sorted_vectors = vectors.repartition(
        n_partitions, *SERIES_KEYS
    ).sortWithinPartitions(*SERIES_KEYS)
    model = KMeans(k=n_clusters, seed=1, predictionCol="cluster_no").fit(sorted_vectors)
    return model.transform(vectors).drop("features")


def _array_sum(values: ColumnLike) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _compute_means_by_hour_of_day(points: DataFrame, start: datetime) -> DataFrame:
    """Average each series by hour of day, before ``start`` (``mean``) and from it on (``actual``).

    Decimal sums are order-independent but have a limited range. Values are therefore summed in a
    unit matching their magnitude, and the partial sums are rescaled to the largest unit for their
    hour of day before being combined.
    """
    exponent = greatest(floor(log2(F.abs("val")) / UNIT_BITS), lit(LEAST_UNIT))
    unit = F.pow(2.0, exponent * UNIT_BITS)
    is_history = col("hour_start") < start
    hourly = aggregate_by_series(
        points,
        hour_start("ts"),
        unit.alias("unit"),
        n=count_aggregate(),
        total=(F.sum, "val"),
        units=(F.sum, (col("val") / unit).cast("decimal(28,16)")),
    ).withColumn("hour", hour_of_day("hour_start"))

    def keep_history(value: Column) -> Column:
        return when(is_history, value)

    def sum_actuals(name: str) -> Column:
        return F.sum(when(~is_history, col(name)))

    max_unit = F.max(keep_history(col("unit"))).over(
        Window.partitionBy(*hash_prefixed_keys(*SERIES_KEYS, "hour"))
    )
    rescaled = col("units").cast("double") * (col("unit") / col("greatest"))
    scaled_sum = F.sum(keep_history(rescaled).cast("decimal(38,16)"))
    n = F.sum(keep_history(col("n")))
    return (
        hourly.withColumn("greatest", max_unit)
        .groupBy(*SERIES_KEYS, "hour")
        .agg(
            size(collect_set(keep_history(col("hour_start")))).alias("n_hours"),
            n.alias("n"),
            F.sum(keep_history(col("total"))).alias("total"),
            (scaled_sum.cast("double") / n * F.max("greatest")).alias("mean"),
            (sum_actuals("total") / sum_actuals("n")).alias("actual"),
        )
    )


def _pooled_mean(groups: Column) -> Column:
    """Return the weighted mean of an array of (n, mean) structs, or null if the total n is 0."""

    def sum_by(selector: Callable[[Column], Column]) -> Column:
        return aggregate(
            groups, lit(0.0), lambda acc, group: acc + coalesce_zero(selector(group))
        )

    def compute_weighted_mean(n: Column) -> Column:
        return when(n > 0, sum_by(lambda group: group["mean"] * (group["n"] / n)))

    return bind(sum_by(lambda group: group["n"]), compute_weighted_mean)
