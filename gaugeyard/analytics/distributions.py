"""Histogram means, percentiles and merges. Metric tables store only a histogram's sum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from gaugeyard.functions.columns import flatten_arrays, coalesce_zero
from gaugeyard.functions.labels import as_label
from gaugeyard.functions.numbers import double_text, is_finite
from gaugeyard.functions.times import hour_start
from gaugeyard.operators.ordered import with_lag_lead
from gaugeyard.operators.routing import SERIES_KEYS, TABLE_KEYS, get_accepted_points
from gaugeyard.operators.series import get_latest_by_arrival
from gaugeyard.sources.schemas import DELTA, RequestProjection

TOTALS_DETAIL = RequestProjection(
    kinds=("histogram", "summary", "exponential_histogram"),
    members=("aggregation_temporality", "start_time_unix_nano", "count", "sum"),
)
BUCKETS_DETAIL = RequestProjection(
    kinds=("histogram",),
    members=("aggregation_temporality", "explicit_bounds", "bucket_counts"),
)
EXPONENTIAL_BUCKETS_DETAIL = RequestProjection(
    kinds=("exponential_histogram",),
    members=("aggregation_temporality", "scale", "zero_count", "positive", "negative"),
)
MIN_SCALE, MAX_SCALE = -10, 20


def compute_hourly_means(requests: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of observations per table, kind and hour.

    Delta points contribute their count and sum directly. Cumulative points contribute the increase
    since the previous cumulative point, or their full values after a reset. The first cumulative
    point of a series contributes nothing.
    """
    totals = struct(
        "count", "sum", coalesce_zero("start_time_unix_nano").alias("started")
    )
    valid_points = _get_timestamped_points(
        requests, TOTALS_DETAIL, (col("count") >= 0) & is_finite("sum")
    )
    points = valid_points.withColumns({"is_delta": _is_delta(), "own": totals})
    deduplicated = get_latest_by_arrival(
        points, [*SERIES_KEYS, "kind", "point_ts"], "is_delta", "own"
    )
    lagged = with_lag_lead(
        deduplicated, [*SERIES_KEYS, "kind", "is_delta"], "point_ts", before=("own", -1)
    )
    current, previous = col("own"), col("before")
    is_reset = (current["count"] < previous["count"]) | (
        current["started"] != previous["started"]
    )

    def sum_increases(name: str) -> Column:
        increase = when(col("is_delta") | is_reset, current[name]).otherwise(
            current[name] - previous[name]
        )
        return coalesce_zero(F.sum(increase))

    return (
        lagged.groupBy(*TABLE_KEYS, "kind", hour_start("point_ts"))
        .agg(
            sum_increases("count").alias("n_observations"),
            sum_increases("sum").alias("total"),
        )
        .withColumn("mean_val", try_divide("total", "n_observations"))
    )


def compute_hourly_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Merge delta histograms by table, hour and bucket bounds, and estimate percentiles.

    Each percentile is interpolated within its bucket. The first bucket starts at 0, or at its
    upper bound if that is negative. Percentiles in the overflow bucket return the highest bound.
    """
    bounds = col("explicit_bounds")
    counts = col("bucket_counts")
    valid_points = _get_timestamped_points(
        requests, BUCKETS_DETAIL, _is_delta() & _has_valid_buckets(bounds, counts)
    )
    group_keys = [*TABLE_KEYS, "hour_start", "explicit_bounds"]
    buckets = (
        get_latest_by_arrival(
            valid_points, [*SERIES_KEYS, "point_ts"], "explicit_bounds", "bucket_counts"
        )
        .select(
            *TABLE_KEYS,
            hour_start("point_ts"),
            bounds,
            posexplode(counts).alias("i", "n"),
        )
        .groupBy(*group_keys, "i")
        .agg(F.sum("n").alias("n"))
        .where(col("n") > 0)
        .withColumns(
            {
                "so_far": F.sum("n").over(Window.partitionBy(*group_keys).orderBy("i")),
                "total": F.sum("n").over(Window.partitionBy(*group_keys)),
                "lower": coalesce(get(bounds, col("i") - 1), least(bounds[0], lit(0))),
                "upper": coalesce(get(bounds, "i"), array_max(bounds)),
            }
        )
    )

    def interpolate_percentile(percentile: int) -> Column:
        # Use decimals scaled by 100 so the target rank is exact for any observation count.
        cumulative_count, total = (
            col(name).cast("decimal(20,0)") for name in ("so_far", "total")
        )
        excess = cumulative_count * 100 - total * percentile
        fraction = 1 - excess.cast("double") / (col("n") * 100.0)
        value = col("lower") + (col("upper") - col("lower")) * fraction
        return min_by(value, when(excess >= 0, col("i"))).alias(f"p{percentile}")

    return (
        buckets.groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_observations"),
            *map(interpolate_percentile, percentiles),
        )
        .withColumn("explicit_bounds", array_join(transform(bounds, double_text), ","))
        .withColumnRenamed("explicit_bounds", "bounds")
    )


def merge_exponential_histograms(requests: DataFrame) -> DataFrame:
    """Merge the delta exponential histograms of each table and hour at their coarsest scale.

    Counts are pre-aggregated at their original scales, so only those few sums need downscaling.
    Reducing the scale by one halves the bucket index.
    """

    def make_bucket(side: str, index: Column, n: Column) -> Column:
        return struct(
            lit(side).alias("side"), index.cast("bigint").alias("i"), n.alias("n")
        )

    def extract_buckets(side: str) -> Column:
        offset = coalesce_zero(f"{side}.offset").cast("bigint")
        return transform(
            f"{side}.bucket_counts", lambda n, j: make_bucket(side, offset + j, n)
        )

    # Always include the zero bucket so that points without counts still affect the merged scale.
    zero_bucket = array(make_bucket("zero", lit(0), col("zero_count")))
    all_buckets = flatten_arrays(
        array(zero_bucket, extract_buckets("positive"), extract_buckets("negative"))
    )
    scale = coalesce_zero("scale")
    is_valid_delta = _is_delta() & scale.between(MIN_SCALE, MAX_SCALE)
    valid_points = _get_timestamped_points(
        requests, EXPONENTIAL_BUCKETS_DETAIL, is_valid_delta
    )
    group_keys = [*TABLE_KEYS, "hour_start"]
    merged_index = call_function(
        "shiftright", col("i"), col("scale") - col("merged_scale")
    )
    return (
        get_latest_by_arrival(
            valid_points,
            [*SERIES_KEYS, "point_ts"],
            "scale",
            "zero_count",
            "positive",
            "negative",
        )
        .select(
            *TABLE_KEYS,
            hour_start("point_ts"),
            scale.alias("scale"),
            inline(all_buckets),
        )
        .groupBy(*group_keys, "scale", "side", "i")
        .agg(F.sum(greatest("n", lit(0))).alias("n"))
        .withColumn(
            "merged_scale", F.min("scale").over(Window.partitionBy(*group_keys))
        )
        .where(col("n") > 0)
        .groupBy(
            *group_keys, "side", merged_index.alias("bucket_index"), "merged_scale"
        )
        .agg(F.sum("n").alias("n_observations"))
    )


def _get_timestamped_points(
    requests: DataFrame, projection: RequestProjection, condition: Column
) -> DataFrame:
    points = get_accepted_points(requests, projection).where(
        condition & col("point_ts").isNotNull()
    )
    return points.withColumn("tags", as_label("tags"))


def _is_delta() -> Column:
    return col("aggregation_temporality").eqNullSafe(DELTA)


def _has_valid_buckets(bounds: Column, counts: Column) -> Column:
    is_increasing = transform(
        bounds, lambda bound, i: (i == 0) | (get(bounds, i - 1) < bound)
    )
    return (
        (size(bounds) > 0)
        & (size(counts) == size(bounds) + 1)
        & (array_min(counts) >= 0)
        & forall(bounds, is_finite)
        & array_min(is_increasing)
    )
