"""Tests for retention, compaction, hash partitioning, SQL and the readings table."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from gaugeyard.plans.sql import statement
from gaugeyard.plans.tables import hash_partition
from gaugeyard.sources import schemas
from gaugeyard.store.compaction import compact
from gaugeyard.store.readings import READINGS, append_readings, look_up_readings
from gaugeyard.store.wide import WideStore
from tests.builders import NOON, at, list_parquet_files, create_dataframe, points
from tests.comparison import assert_rows_equal

MINUTES_PER_DAY = 24 * 60
TODAY = date(2025, 3, 10)


def count_files_by_day(store: WideStore) -> Counter:
    return Counter(
        path.parent.parent.name for path in list_parquet_files(store.location)
    )


def test_readings_are_appended_and_invalid_batches_are_rejected_atomically(tables):
    batch_df = create_dataframe(
        [(NOON, 1, 12.5, 0), (NOON, None, None, None)], schemas.READINGS
    )
    assert append_readings(tables, batch_df, load_no=1) == 2
    initial_files = list_parquet_files(tables.location)
    assert (
        append_readings(
            tables, batch_df.select("flag", "value", "sid", "ts"), load_no=2
        )
        == 2
    )
    assert append_readings(tables, batch_df.where("sid = 9"), load_no=3) == 0
    assert initial_files < list_parquet_files(tables.location)

    with pytest.raises(TypeError):
        append_readings(
            tables,
            batch_df.withColumn("value", batch_df.value.cast("double")),
            load_no=4,
        )
    with pytest.raises(ValueError, match="no ts"):
        append_readings(
            tables,
            batch_df.union(create_dataframe([(None, 1, 1.0, 0)], schemas.READINGS)),
            4,
        )
    assert tables.read(READINGS).count() == 4


def test_lookup_treats_scalar_binding_as_single_row_bindings_table(spark):
    rows = [(NOON, 1, 2.0, 0), (at(1), 1, 1.0, 1), (at(2), None, 9.0, 1)]
    readings_df = create_dataframe(rows, schemas.READINGS)
    assert_rows_equal(look_up_readings(readings_df, 1), [(0, 1, 2, at(1), 1.0, 1)])
    assert_rows_equal(
        look_up_readings(readings_df, None), [(0, None, 0, None, None, None)]
    )
