"""A typed table of sensor readings: bulk appends and lookups by sensor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import StructType

from gaugeyard.functions.columns import coalesce_zero
from gaugeyard.operators.bounded import create_local_df
from gaugeyard.operators.skew import salted_join
from gaugeyard.sources import schemas
from gaugeyard.store.group import TableLayout, TableGroup

READINGS = TableLayout(
    "readings", f"{schemas.READINGS}, load_no int", partition_by=("load_no",)
)


def append_readings(tables: TableGroup, batch_df: DataFrame, load_no: int) -> int:
    """Append a batch to the readings table, creating it if needed, and return the rows written.

    The whole batch is rejected on a schema mismatch or a null ``ts``. The row count and null
    check run on the written files, so the batch is computed only once.
    """
    expected_schema = StructType.fromDDL(schemas.READINGS)
    if sorted(batch_df.dtypes) != sorted(
        (f.name, f.dataType.simpleString()) for f in expected_schema
    ):
        raise TypeError(
            f"a batch of readings has columns {schemas.READINGS}, not {batch_df.dtypes}"
        )
    with tables.transaction():
        readings_df = batch_df.select(
            *expected_schema.names, lit(load_no).alias("load_no")
        )
        written_df = tables.read(READINGS, tables.write(READINGS, readings_df))
        n_rows, n_non_null_ts = written_df.agg(count("*"), count("ts")).first()
        if n_non_null_ts < n_rows:
            raise ValueError(f"{n_rows - n_non_null_ts} readings have no ts")
    return n_rows


def look_up_readings(
    readings_df: DataFrame, lookups: DataFrame | int | None
) -> DataFrame:
    """Return the reading count and latest reading for a sensor ID or a DataFrame of lookups.

    A lookup DataFrame has ``lookup_id`` and ``sid`` columns. It is resolved with a single join, and
    each sensor is aggregated once even if requested repeatedly. A null ID matches nothing.
    """
    if not isinstance(lookups, DataFrame):
        sid = lookups
        lookups = create_local_df(readings_df.sparkSession, [(0, sid)], schemas.LOOKUPS)
        readings_df = readings_df.where(col("sid") == lit(sid))
    sensor_stats_df = readings_df.groupBy("sid").agg(
        count("*").alias("n_rows"), F.max(struct("ts", "value", "flag")).alias("last")
    )
    return salted_join(
        lookups, sensor_stats_df, ["sid"], spread_by="lookup_id", how="left"
    ).select(
        "lookup_id",
        "sid",
        coalesce_zero("n_rows").alias("n_rows"),
        *(col("last")[name].alias(f"last_{name}") for name in ("ts", "value", "flag")),
    )
