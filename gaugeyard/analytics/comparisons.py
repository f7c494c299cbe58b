"""Compare series with each other, across all services."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    desc,
    greatest,
    grouping_id,
    least,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from gaugeyard.functions.columns import hash_prefixed_keys, coalesce_empty
from gaugeyard.functions.numbers import is_finite
from gaugeyard.functions.times import utc_date, hour_start
from gaugeyard.operators.bounded import broadcast_if_small
from gaugeyard.operators.flatten import HOST_KEY
from gaugeyard.operators.ranks import exact_percentiles
from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.routing import SERIES_KEYS
from gaugeyard.operators.series import (
    SERIES_ID_COLUMNS,
    count_aggregate,
    aggregate_by_series,
    series_id,
    get_series_names,
)

ZONE_KEY = "zone"

# A series is treated as constant if its range is at most this fraction of its max absolute value.
CONSTANT_TOLERANCE = 1e-9


def get_top_series_by_p95(points: DataFrame, n_top: int = 5) -> DataFrame:
    """Return the ``n_top`` series with the highest exact 95th percentile per metric and day."""
    day = utc_date("ts").alias("day_date")
    finite_points = materialize(
        points.where(is_finite("val")).select(*series_id(), day, "val")
    )
    percentiles = exact_percentiles(
        finite_points, [*SERIES_ID_COLUMNS, "day_date"], "val", {"p95": 95}
    )
    # Spark pushes the rank limit down to each task before the shuffle.
    rank_window = Window.partitionBy("metric", "day_date").orderBy(
        desc("p95"), "db", "tags"
    )
    return (
        percentiles.join(get_series_names(points), SERIES_ID_COLUMNS)
        .withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= n_top)
        .select("metric", "day_date", "rank_no", "db", "tags", "p95", "n_values")
    )


def correlate_with_metric(
    points: DataFrame, db: str, metric: str, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly means between one table and every other series."""
    finite_points = points.where(is_finite("val"))
    hour = hour_start("ts")
    is_target = (col("db") == db) & (col("metric") == metric)
    target_means = materialize(
        finite_points.where(is_target).groupBy(hour).agg(avg("val").alias("y"))
    )
    hourly = aggregate_by_series(
        finite_points.where(~is_target), hour, total=(F.sum, "val"), n=count_aggregate()
    )

    def is_non_constant(name: str) -> Column:
        return F.max(name) - F.min(name) > CONSTANT_TOLERANCE * F.max(F.abs(name))

    def scale_by_max_abs(name: str) -> Column:
        """Scale to [-1, 1] per series so that squaring neither overflows nor underflows."""
        return try_divide(
            name,
            F.max(F.abs(name)).over(
                Window.partitionBy(*hash_prefixed_keys(*SERIES_KEYS))
            ),
        )

    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clamped = when(is_finite(pearson), greatest(lit(-1.0), least(lit(1.0), pearson)))
    return (
        hourly.withColumn("x", col("total") / col("n"))
        .join(broadcast_if_small(target_means), "hour_start")
        .withColumns({name: scale_by_max_abs(name) for name in ("x", "y")})
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_hours"),
            when(is_non_constant("x") & is_non_constant("y"), clamped).alias(
                "correlation"
            ),
        )
        .where(col("n_hours") >= min_hours)
    )


def compute_zone_totals(points: DataFrame) -> DataFrame:
    """Aggregate finite values by zone and service, by each alone, and overall (see ``grain``).

    Rows are pre-aggregated per host, so the cube's four grouping sets replicate only those rows.
    """
    zone, host = (coalesce_empty(col("tags")[key]) for key in (ZONE_KEY, HOST_KEY))
    host_stats = (
        points.where(is_finite("val"))
        .groupBy(zone.alias("zone"), "db", host.alias("host"))
        .agg(
            count("*").alias("n"),
            F.sum("val").alias("total"),
            F.max("val").alias("peak"),
        )
    )
    grain = lit(["zone_db", "zone", "db", "all"])[grouping_id().cast("int")]
    return (
        host_stats.cube("zone", "db")
        .agg(
            grain.alias("grain"),
            F.sum("n").alias("n_values"),
            count_distinct(when(col("host") != "", col("host"))).alias("n_hosts"),
            (F.sum("total") / F.sum("n")).alias("avg_val"),
            F.max("peak").alias("max_val"),
        )
        .select("grain", "zone", "db", "n_values", "n_hosts", "avg_val", "max_val")
    )
