"""Row-level reconciliation of a store against its source requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from gaugeyard.functions.labels import as_label
from gaugeyard.functions.times import hour_start, partition_day
from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.routing import SERIES_KEYS, TABLE_KEYS, get_accepted_points
from gaugeyard.store.group import TableLayout, TableGroup
from gaugeyard.store.wide import WideStore

DIFFERENCES = TableLayout(
    "audit_differences",
    """db string, metric string, tags string, fields string, ts timestamp, val double,
       n_expected bigint, n_stored bigint, day date""",
    partition_by=("day",),
)


def audit(store: WideStore, requests: DataFrame, audit_tables: TableGroup) -> DataFrame:
    """Reconcile stored rows with those expected under the default rules, per table and hour.

    Rows are matched one-to-one on table, ts, val, tags and fields. The ``DIFFERENCES`` table in
    ``audit_tables`` is overwritten with the mismatches. The metric tables are not modified.
    """

    def prepare_for_comparison(points: DataFrame, is_stored: bool) -> DataFrame:
        match_columns = (*TABLE_KEYS, as_label("tags"), as_label("fields"), "ts", "val")
        return points.select(*match_columns, lit(is_stored).alias("is_stored"))

    combined = prepare_for_comparison(get_accepted_points(requests), False).union(
        prepare_for_comparison(store.points(), True)
    )
    row_counts = materialize(
        combined.groupBy(*combined.drop("is_stored").columns).agg(
            count_if(~col("is_stored")).alias("n_expected"),
            count_if("is_stored").alias("n_stored"),
        )
    )
    count_diff = col("n_expected") - col("n_stored")
    mismatches = row_counts.where(count_diff != 0).withColumn(
        "day", partition_day("ts")
    )
    audit_tables.replace(DIFFERENCES, audit_tables.segments(DIFFERENCES), mismatches)

    count_exprs = {
        "n_expected": col("n_expected"),
        "n_stored": col("n_stored"),
        "n_missing": greatest(count_diff, lit(0)),
        "n_surplus": greatest(-count_diff, lit(0)),
    }
    n_affected_series = count_if(col("n_missing") + col("n_surplus") > 0)
    return (
        row_counts.groupBy(*SERIES_KEYS, hour_start("ts"))
        .agg(*(F.sum(expr).alias(name) for name, expr in count_exprs.items()))
        .groupBy(*TABLE_KEYS, "hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            n_affected_series.alias("n_series_hit")
        )
    )
