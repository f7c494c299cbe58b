"""Jobs for the typed sensor readings table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, lit

from gaugeyard.analytics.timelines import compute_time_weighted_means
from gaugeyard.files import create_scratch_dir
from gaugeyard.functions.numbers import finite_or_null
from gaugeyard.functions.times import DAY
from gaugeyard.plans.site import TODAY
from gaugeyard.sources.tables import Inputs
from gaugeyard.store.group import TableGroup
from gaugeyard.store.readings import READINGS, append_readings, look_up_readings


def readings_bulk_append(
    spark: SparkSession, data_dir: str, split_at: datetime = TODAY + DAY
) -> DataFrame:
    """Append readings in two batches and report affected row counts alongside stored row stats."""
    readings_df = Inputs(spark, data_dir).readings()
    tables = TableGroup(spark, create_scratch_dir(spark, "readings"))
    affected_counts = [
        append_readings(tables, readings_df.where(col("ts") < split_at), load_no=1),
        append_readings(tables, readings_df.where(col("ts") >= split_at), load_no=2),
    ]
    return (
        tables.read(READINGS)
        .groupBy("load_no", "sid", "flag")
        .agg(
            count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(finite_or_null("value")).alias("min_value"),
            F.max(finite_or_null("value")).alias("max_value"),
        )
        .withColumn(
            "affected_rows",
            element_at(lit(affected_counts), col("load_no")).cast("bigint"),
        )
    )


def readings_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up readings by sensor id for each set of bind parameters."""
    inputs = Inputs(spark, data_dir)
    return look_up_readings(inputs.readings(), inputs.lookups())


def readings_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted hourly means and coverage for each sensor."""
    return compute_time_weighted_means(Inputs(spark, data_dir).readings())
