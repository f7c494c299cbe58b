"""Jobs that inspect a store's table definitions, layout and contents after a load."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    lit,
    map_concat,
    map_filter,
)

from gaugeyard.analytics.profiles import profile_columns
from gaugeyard.files import create_scratch_dir
from gaugeyard.functions.numbers import finite_sum
from gaugeyard.functions.times import DAY, HOUR
from gaugeyard.ingest.adoption import import_tables
from gaugeyard.ingest.ledger import counts_table, outcomes
from gaugeyard.ingest.metrics import STRICT_OPTIONS, load_requests
from gaugeyard.operators.bounded import create_local_df
from gaugeyard.operators.flatten import HOST_KEY
from gaugeyard.operators.routing import TABLE_KEYS
from gaugeyard.operators.series import count_aggregate, aggregate_by_series
from gaugeyard.plans import site
from gaugeyard.plans.streams import request_feed
from gaugeyard.plans.upkeep import restored_database
from gaugeyard.sources.tables import Inputs
from gaugeyard.store.group import TableGroup
from gaugeyard.store.readings import READINGS, append_readings
from gaugeyard.store.retention import expire, retention_report
from gaugeyard.store.sql import run_sql
from gaugeyard.store.typed import (
    TypedColumn,
    InvalidBatchError,
    declare_table,
    insert_batch,
    read_declared,
)
from gaugeyard.store.wide import WideStore
from gaugeyard.streaming.ingest import stream_requests

ROUTES_STATEMENT = """
    SELECT `http.route` AS route, `http.status_code` AS status_code, count(*) AS n_rows,
           count(DISTINCT `host.name`) AS n_hosts, max(ts) AS last_ts
    FROM `http.server.requests`
    GROUP BY 1, 2
"""
RECENT_VALUES_STATEMENT = """
    SELECT `host.name` AS host, ts, val FROM IDENTIFIER(:table) WHERE ts >= :since AND val > :above
"""


def create_on_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing tables, load the requests, and return every table's definition."""
    inputs = Inputs(spark, data_dir)
    store = WideStore(spark, create_scratch_dir(spark, "store"))
    import_tables(store, inputs.store_tables())
    existing_tables = set(store.tables)
    load_requests(store, inputs.requests())
    definitions = (
        (
            *name,
            name not in existing_tables,
            len(t.key_tags),
            len(t.columns),
            t.partitions,
            t.ttl_hours,
        )
        for name, t in store.tables.items()
    )
    schema = """db string, metric string, is_new boolean, n_key_tags int, n_columns int,
        n_partitions int, ttl_hours int"""
    return create_local_df(spark, definitions, schema)


def evolve_on_write(
    spark: SparkSession, data_dir: str, split_at: datetime = site.NOW + 6 * HOUR
) -> DataFrame:
    """Load the requests in two batches and report usage of the columns added by the second."""
    store = WideStore(spark, create_scratch_dir(spark, "store"))
    requests = Inputs(spark, data_dir).requests()
    load_requests(store, requests.where(col("received_at") < split_at))
    existing_columns = store.registry()
    load_requests(store, requests.where(col("received_at") >= split_at))
    return store.column_usage().join(
        existing_columns, [*TABLE_KEYS, "column_name"], "anti"
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests and return the row count and value sum per table and day."""
    daily_groups = (
        _build_loaded_store(spark, data_dir)
        .points()
        .groupBy(*TABLE_KEYS, col("day").alias("day_date"))
    )
    return daily_groups.agg(
        count("*").alias("n_rows"), finite_sum("val").alias("sum_val")
    )


def affected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests and return the per-table row counts reported by the load."""
    store = WideStore(spark, create_scratch_dir(spark, "store"))
    return counts_table(spark, load_requests(store, Inputs(spark, data_dir).requests()))


def hash_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests and count rows and series per hash partition to show skew.

    The hash is computed over the key columns, so a key column sent as a field counts as a tag here.
    """
    store = _build_loaded_store(spark, data_dir)
    key_fields = map_filter("fields", lambda key, _: array_contains("key_tags", key))
    points_with_keys = store.points().join(store.lookup(), TABLE_KEYS)
    points = points_with_keys.withColumn("tags", map_concat("tags", key_fields))
    return (
        aggregate_by_series(
            points, col("bucket").alias("bucket_no"), n_rows=count_aggregate()
        )
        .groupBy(*TABLE_KEYS, "bucket_no")
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_series"))
    )


def ttl_retention(
    spark: SparkSession, data_dir: str, now: datetime = site.NOW + DAY + 18 * HOUR
) -> DataFrame:
    """Load the requests with the default one-day TTL and report what is retained at ``now``."""
    store = _build_loaded_store(spark, data_dir)
    expire(store, now)
    return retention_report(store)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests in strict mode and count each table's points by outcome."""
    store = WideStore(spark, create_scratch_dir(spark, "store"))
    stream_requests(
        store, request_feed(spark, data_dir), STRICT_OPTIONS
    ).awaitTermination()
    return (
        outcomes(store)
        .groupBy(*TABLE_KEYS, "outcome")
        .agg(count("*").alias("n_points"))
    )


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all sensor readings as one typed batch and read the table back."""
    tables = TableGroup(spark, create_scratch_dir(spark, "readings"))
    append_readings(tables, Inputs(spark, data_dir).readings(), load_no=1)
    return tables.read(READINGS).drop("load_no")


def typed_table_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare three tables, insert a typed batch into each, and profile the columns read back."""
    inputs = Inputs(spark, data_dir)
    store = WideStore(spark, create_scratch_dir(spark, "store"))

    def load_and_profile(
        db: str, table: str, source: DataFrame, *extra_columns: TypedColumn
    ) -> DataFrame:
        non_map_dtypes = [
            (name, dtype)
            for name, dtype in source.dtypes
            if not dtype.startswith("map")
        ]
        columns = [
            TypedColumn(name, dtype, not_null=name == "ts")
            for name, dtype in non_map_dtypes
        ]
        declare_table(store, db, table, [*columns, *extra_columns])
        batch = source.select(*(name for name, _ in reversed(non_map_dtypes)))
        n_rejected_batches = 0
        try:
            n_affected = insert_batch(store, db, table, batch)
        except InvalidBatchError:
            n_rejected_batches += 1
            n_affected = insert_batch(
                store, db, table, batch.where(col("ts").isNotNull())
            )
        return profile_columns(read_declared(store, db, table)).select(
            lit(f"{db}.{table}").alias("table_name"),
            "*",
            lit(n_affected).cast("bigint").alias("affected_rows"),
            lit(n_rejected_batches).cast("bigint").alias("n_refused"),
        )

    profiles = [
        load_and_profile("plant", "readings", inputs.readings()),
        load_and_profile("history", "points", inputs.stored_points()),
        load_and_profile(
            "tracing",
            "spans",
            inputs.spans(),
            TypedColumn("note", "string", default=""),
        ),
    ]
    return reduce(DataFrame.union, profiles)


def sql_query(
    spark: SparkSession, data_dir: str, db: str = "metrics_auth"
) -> DataFrame:
    """Run a SQL query that summarizes one service's HTTP metrics by route and status code."""
    expected_columns = {
        site.HTTP_REQUESTS: ["http.route", "http.status_code", HOST_KEY]
    }
    return run_sql(
        restored_database(spark, data_dir, db),
        db,
        ROUTES_STATEMENT,
        expects=expected_columns,
    )


def param_query(
    spark: SparkSession,
    data_dir: str,
    db: str = "metrics_checkout",
    since: datetime = site.TODAY,
    above: float = 0.3,
) -> DataFrame:
    """Query recent high CPU usage, binding the table name and filter values as SQL parameters."""
    store = restored_database(spark, data_dir, db)
    args = {"table": f"`{site.CPU}`", "since": since, "above": above}
    return run_sql(
        store, db, RECENT_VALUES_STATEMENT, args, expects={site.CPU: [HOST_KEY]}
    )


def _build_loaded_store(spark: SparkSession, data_dir: str) -> WideStore:
    store = WideStore(spark, create_scratch_dir(spark, "store"))
    load_requests(store, Inputs(spark, data_dir).requests())
    return store
