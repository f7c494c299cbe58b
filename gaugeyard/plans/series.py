"""Jobs that report on stored points or maintain summaries and models built from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from gaugeyard.analytics import (
    cardinality,
    comparisons,
    models,
    rollups,
    sketches,
    timelines,
)
from gaugeyard.analytics.counters import compute_error_budget_burn
from gaugeyard.files import create_scratch_dir
from gaugeyard.functions.times import DAY, utc_date, utc
from gaugeyard.operators.bounded import collect_metadata
from gaugeyard.operators.routing import get_accepted_points
from gaugeyard.plans import site
from gaugeyard.sources.tables import Inputs
from gaugeyard.store.group import LoadId, TableGroup


def tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tags that drive each table's cardinality and the reduction from dropping each."""
    return cardinality.compute_tag_cardinality_impact(_read_points(spark, data_dir))


def series_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, resumed and last-seen series per service and hour."""
    return cardinality.compute_series_churn(_read_points(spark, data_dir))


def series_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series catalog from stored points, then upsert the series from the requests."""
    inputs = Inputs(spark, data_dir)
    tables = TableGroup(spark, create_scratch_dir(spark, "catalog"))
    rollups.update_catalog(tables, inputs.stored_points(), LoadId("stored points"))
    rollups.update_catalog(
        tables, get_accepted_points(inputs.requests()), LoadId("requests")
    )
    return rollups.read_catalog(tables)


def rollup_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly rollup of stored points, then merge in each day's requests by event time."""
    inputs = Inputs(spark, data_dir)
    tables = TableGroup(spark, create_scratch_dir(spark, "rollup"))
    rollups.update_rollup(
        tables, inputs.stored_points(), LoadId("stored points"), initial=True
    )
    requests_df = inputs.requests()
    received_at = col("received_at")
    for (day,) in sorted(
        collect_metadata(requests_df.select(utc_date(received_at)).distinct(), "days")
    ):
        start = utc(day.isoformat())
        points_df = get_accepted_points(
            requests_df.where((received_at >= start) & (received_at < start + DAY))
        )
        event_time_df = points_df.withColumn("ts", coalesce("point_ts", received_at))
        rollups.update_rollup(tables, event_time_df, LoadId(f"requests of {day}"))
    return rollups.read_rollup(tables)


def series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily rollups of every series, and read both back."""
    tables = TableGroup(spark, create_scratch_dir(spark, "rollup"))
    rollups.downsample(tables, _read_points(spark, data_dir))
    return rollups.read_downsampled(tables, "hour").union(
        rollups.read_downsampled(tables, "day")
    )


def series_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series on the hour and half hour with forward fill and interpolation."""
    return timelines.resample(_read_points(spark, data_dir))


def series_gaps(
    spark: SparkSession, data_dir: str, now: datetime = site.NOW
) -> DataFrame:
    """Find gaps longer than 40 minutes in each series, including ongoing gaps."""
    return timelines.find_gaps(_read_points(spark, data_dir), now)


def memory_ratio_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare memory usage to the most recently reported limit using an as-of join."""
    return timelines.join_usage_to_limits(
        _read_points(spark, data_dir, site.MEMORY_USAGE),
        _read_points(spark, data_dir, site.MEMORY_LIMIT),
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's hourly error ratio and six-hour burn rate for a 0.1% error budget."""
    burn_rate_df = compute_error_budget_burn(
        _read_points(spark, data_dir, site.HTTP_REQUESTS), hours=6
    )
    return burn_rate_df.withColumnRenamed("burn", "burn_6h")


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when CPU utilization or gateway queue depth stayed above its threshold."""
    return timelines.find_alert_episodes(
        _read_points(spark, data_dir), site.ALERT_THRESHOLDS
    )


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five series per metric and day, ranked by 95th percentile."""
    return comparisons.get_top_series_by_p95(_read_points(spark, data_dir))


def series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each series with the gateway's queue depth."""
    return comparisons.correlate_with_metric(
        _read_points(spark, data_dir), site.GATEWAY_DB, site.QUEUE_DEPTH
    )


def zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU utilization by zone and service, with subtotals and a grand total."""
    return comparisons.compute_zone_totals(_read_points(spark, data_dir, site.CPU))


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate series counts per service and day, per service and overall from saved sketches."""
    tables = TableGroup(spark, create_scratch_dir(spark, "sketches"))
    sketches.write_series_sketches(tables, _read_points(spark, data_dir))
    return sketches.estimate_series_cardinality(tables)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles for each table."""
    return sketches.estimate_daily_quantiles(_read_points(spark, data_dir))


def approx_heavy_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the store's most frequent tag values, which would skew hash partitions."""
    return sketches.find_frequent_tag_values(_read_points(spark, data_dir))


def cpu_forecast(
    spark: SparkSession, data_dir: str, start: datetime = site.TODAY
) -> DataFrame:
    """Return predicted and actual CPU utilization per host for the 12 hours from ``start``."""
    return models.forecast_hourly_means(
        _read_points(spark, data_dir, site.CPU), start
    ).drop("metric")


def seasonal_anomalies(
    spark: SparkSession, data_dir: str, start: datetime = site.TODAY
) -> DataFrame:
    """Fit gauge baselines on data before ``start`` and flag anomalies from ``start`` onward."""
    gauges_df = _read_points(
        spark, data_dir, site.CPU, site.SIGNAL_STRENGTH, site.QUEUE_DEPTH
    )
    tables = TableGroup(spark, create_scratch_dir(spark, "baselines"))
    models.fit_baselines(tables, gauges_df.where(col("ts") < start))
    return models.find_anomalies(tables, gauges_df.where(col("ts") >= start))


def memory_trend(
    spark: SparkSession, data_dir: str, now: datetime = site.NOW
) -> DataFrame:
    """Forecast each process's memory usage one day ahead from its growth since the last restart."""
    usage_df = _read_points(spark, data_dir, site.MEMORY_USAGE)
    return models.forecast_growth_since_restart(usage_df, now).drop("metric")


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into four clusters by the shape of their daily CPU load profile."""
    tables = TableGroup(spark, create_scratch_dir(spark, "profiles"))
    return models.cluster_profiles(
        tables, _read_points(spark, data_dir, site.CPU)
    ).drop("metric")


def _read_points(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    points_df = Inputs(spark, data_dir).stored_points()
    return points_df.where(col("metric").isin(*metrics)) if metrics else points_df
