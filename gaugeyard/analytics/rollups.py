"""Summary tables retained longer than the raw points: a series catalog and time-based rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, try_divide, when

from gaugeyard.functions.numbers import finite_or_null, is_finite
from gaugeyard.functions.times import DAY, HOUR, utc_date, hour_start, period_start
from gaugeyard.operators.routing import SERIES_KEYS, TABLE_KEYS
from gaugeyard.operators.series import count_aggregate, aggregate_by_series
from gaugeyard.store.group import TableLayout, LoadId, TableGroup
from gaugeyard.store.upsert import upsert_and_repartition, upsert_in_place

SERIES_CATALOG = TableLayout(
    "series_catalog",
    """db string, metric string, tags string, first_ts timestamp, last_ts timestamp,
       n_rows bigint, first_merge int, last_merge int, last_day date""",
    partition_by=("last_day",),
)
TABLE_ROLLUP = TableLayout(
    "table_rollup",
    """db string, metric string, hour_start timestamp, n_values bigint, sum_val double,
       min_val double, max_val double, n_merged bigint, day date""",
    partition_by=("day",),
)
_PERIOD_COLUMNS = """db string, metric string, tags string, period_start timestamp, n_rows bigint,
    n_values bigint, min_val double, max_val double, sum_val double,
    last struct<ts timestamp, val double>, day date"""
DOWNSAMPLED = {
    "hour": TableLayout("series_hourly", _PERIOD_COLUMNS, partition_by=("day",)),
    "day": TableLayout("series_daily", _PERIOD_COLUMNS, partition_by=("day",)),
}


def update_catalog(tables: TableGroup, points: DataFrame, load_id: LoadId) -> None:
    """Upsert a load's series into the catalog, unless the load was already applied."""
    if tables.applied(load_id):
        return
    merge_no = tables.properties.get("catalog_merges", 0) + 1
    series_stats = aggregate_by_series(
        points, first_ts=(F.min, "ts"), last_ts=(F.max, "ts"), n_rows=count_aggregate()
    )
    updates = series_stats.withColumns(
        {"first_merge": lit(merge_no), "last_merge": lit(merge_no)}
    )
    merge_fns = dict(
        first_ts=F.min, last_ts=F.max, n_rows=F.sum, first_merge=F.min, last_merge=F.max
    )
    with tables.transaction(load_id):
        upsert_and_repartition(
            tables,
            SERIES_CATALOG,
            updates,
            SERIES_KEYS,
            utc_date("last_ts"),
            **merge_fns,
        )
        tables.properties["catalog_merges"] = merge_no


def read_catalog(tables: TableGroup) -> DataFrame:
    """Read the catalog, with ``merge_action`` showing how the latest load affected each series."""
    latest_merge_no = tables.properties.get("catalog_merges", 0)
    action = (
        when(col("first_merge") == latest_merge_no, "inserted")
        .when(col("last_merge") == latest_merge_no, "updated")
        .otherwise("unchanged")
    )
    return tables.read(SERIES_CATALOG).select(
        *SERIES_KEYS, "first_ts", "last_ts", "n_rows", action.alias("merge_action")
    )


def update_rollup(
    tables: TableGroup, points: DataFrame, load_id: LoadId, initial: bool = False
) -> None:
    """Upsert finite values into the hourly rollup by ``ts``, unless the load was already applied.

    Only the affected day partitions are rewritten. ``n_merged`` counts the values added after
    the ``initial`` load.
    """
    if tables.applied(load_id):
        return
    hourly = (
        points.where(is_finite("val"))
        .groupBy(*TABLE_KEYS, hour_start("ts"))
        .agg(
            count("*").alias("n_values"),
            F.sum("val").alias("sum_val"),
            F.min("val").alias("min_val"),
            F.max("val").alias("max_val"),
            count_if(lit(not initial)).alias("n_merged"),
        )
        .withColumn("day", utc_date("hour_start"))
    )
    merge_fns = dict(
        n_values=F.sum, sum_val=F.sum, min_val=F.min, max_val=F.max, n_merged=F.sum
    )
    with tables.transaction(load_id):
        upsert_in_place(
            tables, TABLE_ROLLUP, hourly, [*TABLE_KEYS, "hour_start"], **merge_fns
        )


def read_rollup(tables: TableGroup) -> DataFrame:
    """Read the hourly rollup of every table, adding the mean as ``avg_val``."""
    mean = (col("sum_val") / col("n_values")).alias("avg_val")
    return tables.read(TABLE_ROLLUP).select(
        *TABLE_KEYS,
        "hour_start",
        "n_values",
        "sum_val",
        "min_val",
        "max_val",
        mean,
        "n_merged",
    )


def downsample(tables: TableGroup, points: DataFrame) -> None:
    """Write hourly and daily rollups of each series, overwriting the affected day partitions.

    ``points`` must cover complete days. The daily table is derived from the hourly table rather
    than from the raw points.
    """
    finite_val = finite_or_null("val")
    aggregates = {
        "n_rows": count_aggregate(),
        "n_values": count_aggregate(is_finite("val")),
        "min_val": (F.min, finite_val),
        "max_val": (F.max, finite_val),
        "sum_val": (F.sum, finite_val),
        "last": (F.max, when(is_finite("val"), struct("ts", "val"))),
    }
    hourly = aggregate_by_series(
        points, period_start("ts", HOUR).alias("period_start"), **aggregates
    )
    with tables.transaction():
        hourly_layout = DOWNSAMPLED["hour"]
        new_segments = tables.replace_partitions(
            hourly_layout, hourly.withColumn("day", utc_date("period_start"))
        )
        daily = (
            tables.read(hourly_layout, new_segments)
            .groupBy(
                *SERIES_KEYS,
                "day",
                period_start("period_start", DAY).alias("period_start"),
            )
            .agg(
                *(
                    merge_fn(col(name)).alias(name)
                    for name, (merge_fn, _) in aggregates.items()
                )
            )
        )
        tables.replace_partitions(DOWNSAMPLED["day"], daily)


def read_downsampled(tables: TableGroup, resolution: str) -> DataFrame:
    """Read the series rollups at the given resolution, 'hour' or 'day'."""
    return tables.read(DOWNSAMPLED[resolution]).select(
        *SERIES_KEYS,
        lit(resolution).alias("resolution"),
        "period_start",
        "n_rows",
        "n_values",
        "min_val",
        "max_val",
        try_divide("sum_val", "n_values").alias("avg_val"),
        col("last.val").alias("last_val"),
    )
