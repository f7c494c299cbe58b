"""Tests for hash key changes, typed inserts, audits, exports, and maintenance beyond the listing limit."""

import json
import math
from datetime import date

import pytest
from gaugeyard.ingest.metrics import STRICT_OPTIONS, load_requests
from gaugeyard.plans.sql import statement
from gaugeyard.store.audit import DIFFERENCES, audit
from gaugeyard.store.compaction import compact
from gaugeyard.store.sql import run_sql
from gaugeyard.store.typed import (
    TypedColumn,
    InvalidBatchError,
    declare_table,
    insert_batch,
)
from gaugeyard.store.wide import WideStore
from tests.builders import (
    NOON,
    at,
    build_resource_metrics,
    create_dataframe,
    build_gauge,
    point,
    points,
    build_request,
    requests,
)
from tests.comparison import assert_rows_equal

MINUTES_PER_DAY = 24 * 60


def test_typed_insert_resolves_columns_by_name_and_rejects_invalid_batches_atomically(
    spark, store
):
    lowercase_column = TypedColumn("a.note", "string", "")
    uppercase_column = TypedColumn("A.NOTE", "LONG", 7)
    ts_column = TypedColumn("ts", "timestamp", not_null=True)
    declare_table(store, "plant", "t", [ts_column, lowercase_column, uppercase_column])
    store = WideStore(spark, store.location)
    batch_df = create_dataframe([(None, NOON)], "note string, ts timestamp").toDF(
        "a.note", "ts"
    )
    assert insert_batch(store, "plant", "t", batch_df) == 1
    assert insert_batch(store, "plant", "t", batch_df.select("ts")) == 1
    invalid_batches = {
        "ts": create_dataframe([(NOON,), (None,)], "ts timestamp"),
        "extra": batch_df.toDF("extra", "ts"),
        "A.NOTE": batch_df.toDF("A.NOTE", "ts"),
    }
    for column, invalid_df in invalid_batches.items():
        with pytest.raises(InvalidBatchError) as exc_info:
            insert_batch(store, "plant", "t", invalid_df)
        assert exc_info.value.column == column
    assert_rows_equal(
        run_sql(store, None, "TABLE plant.t"), [(NOON, None, 7), (NOON, "", 7)]
    )
    assert store.leftovers() == []


def test_typed_insert_into_metric_table_uses_its_hash_key(store):
    load_requests(
        store,
        requests(
            build_request(
                1, build_resource_metrics(build_gauge("m", point(1)), host="a")
            )
        ),
    )
    rows = [("b", NOON, 2.0), (None, at(-MINUTES_PER_DAY), None)]
    batch_df = create_dataframe(rows, "host string, ts timestamp, val double")
    assert insert_batch(store, "metrics_shop", "m", batch_df) == 2
    assert_rows_equal(
        store.table("metrics_shop", "m", key={"host": "b"}), [(NOON, 2.0, "b", "")]
    )
    assert_rows_equal(
        store.table("metrics_shop", "m").select("host"), [("a",), ("b",), (None,)]
    )
    assert store.points().count() == 3
    with pytest.raises(InvalidBatchError, match="'ts' is null"):
        insert_batch(store, "metrics_shop", "m", batch_df.drop("ts"))


def test_audit_reports_changed_and_duplicated_rows(store, tables):
    requests_df = requests(
        build_request(
            1,
            build_resource_metrics(
                build_gauge("m", point(3), point(math.nan), point(-0.0))
            ),
        )
    )
    load_requests(store, requests_df, STRICT_OPTIONS)
    summary_df = audit(store, requests_df, tables).drop("db", "metric")
    assert_rows_equal(summary_df, [(NOON, 3, 3, 1, 1, 1)])
    differences_df = tables.read(DIFFERENCES).select("val", "n_expected", "n_stored")
    assert_rows_equal(differences_df, [(3.0, 1, 0), (0.0, 1, 2)])
