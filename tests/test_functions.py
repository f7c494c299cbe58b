"""Tests for value formatting, attribute maps, labels and time arithmetic."""

import math
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gaugeyard.functions.attributes import attribute_map
from gaugeyard.functions.labels import label
from gaugeyard.functions.numbers import double_text
from gaugeyard.functions.times import utc_date, hour_of_day, hour_start, utc
from gaugeyard.sources.schemas import ATTRIBUTES
from tests.builders import build_attributes, create_dataframe
from tests.comparison import assert_rows_equal, collect_rows

large_example_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def test_double_text_uses_scientific_notation_only_for_extreme_magnitudes(spark):
    expected = {
        0.0: "0",
        1.0: "1",
        100.0: "100",
        -12.5: "-12.5",
        0.0005: "0.0005",
        1e7: "10000000",
        1e-6: "0.000001",
        1e-7: "1e-7",
        1e20: "100000000000000000000",
        1e21: "1e+21",
        2e23: "2e+23",
        5e-324: "5e-324",
        0.1 + 0.2: "0.30000000000000004",
        1.2914426619293972e18: "1291442661929397200",
        math.nan: "NaN",
        -math.inf: "-Infinity",
    }
    doubles_df = create_dataframe([(number,) for number in expected], "x double")
    assert_rows_equal(doubles_df.select("x", double_text(col("x"))), expected.items())


@large_example_settings
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_double_text_round_trips_with_same_digit_count_as_repr(spark, numbers):
    def count_significant_digits(text: str) -> int:
        return len(text.split("e")[0].replace(".", "").strip("-0"))

    doubles_df = create_dataframe([(number,) for number in numbers], "x double")
    for number, text in collect_rows(doubles_df.select("x", double_text(col("x")))):
        assert float(text) == number
        assert count_significant_digits(text) == count_significant_digits(repr(number))


def test_attribute_map_keeps_last_value_per_key_after_optionally_dropping_empty_values(
    spark,
):
    attributes = build_attributes(
        [("a", 1), ("b", True), ("a", ""), (None, b"\x00" * 60), ("c", None)]
    )
    attributes_df = create_dataframe([(attributes,), (None,)], f"sent {ATTRIBUTES}")
    maps_df = attributes_df.select(
        attribute_map(col("sent")), attribute_map(col("sent"), drop_empty=True)
    )
    common_entries = {"b": "true", "": "A" * 80}
    assert_rows_equal(
        maps_df,
        [(common_entries | {"a": "", "c": ""}, common_entries | {"a": "1"}), ({}, {})],
    )


def test_label_sorts_by_key_and_escapes_separators(spark):
    tag_maps = [
        {"a.b": "1", "a": "x=y,z\\", "B": "2", "gone": "", "unset": None},
        {},
        None,
    ]
    labels_df = create_dataframe(
        [(tags,) for tags in tag_maps], "tags map<string,string>"
    ).select(label("tags"), label("tags", keep_empty=True))
    non_empty_pairs = r"B=2,a=x\=y\,z\\,a.b=1"
    assert_rows_equal(
        labels_df,
        [(non_empty_pairs, f"{non_empty_pairs},gone=,unset="), ("", ""), ("", "")],
    )


@large_example_settings
@given(
    st.lists(
        st.dictionaries(st.text("a,=\\"), st.text("a,=\\", min_size=1)), min_size=30
    )
)
def test_distinct_tag_sets_have_distinct_labels(spark, tag_maps):
    labels_df = create_dataframe(
        [(tags,) for tags in tag_maps], "tags map<string,string>"
    ).select(label("tags"))
    assert labels_df.distinct().count() == len(
        {frozenset(tags.items()) for tags in tag_maps}
    )


def test_hour_and_date_functions_use_utc_before_and_after_epoch(spark):
    timestamps_df = create_dataframe(
        [(utc("2025-03-10 23:59:59"),), (utc("1969-12-31 00:30"),)], "ts timestamp"
    )
    assert_rows_equal(
        timestamps_df.select(hour_start("ts"), hour_of_day("ts"), utc_date("ts")),
        [
            (utc("2025-03-10 23:00"), 23, date(2025, 3, 10)),
            (utc("1969-12-31 00:00"), 0, date(1969, 12, 31)),
        ],
    )


def test_double_text_uses_shortest_representation_for_powers_of_two(spark):
    powers_df = create_dataframe(
        [(sign * 2.0**n,) for n in range(-1074, 1024) for sign in (1, -1)], "x double"
    )
    for number, text in collect_rows(powers_df.select("x", double_text(col("x")))):
        assert Decimal(text) == Decimal(repr(number))
