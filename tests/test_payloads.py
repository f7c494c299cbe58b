"""Tests for decoding JSON payloads and export files. The malformed payloads are synthetic."""

import json

import pytest
from gaugeyard.ingest.dead_letters import RECOVERED_LETTERS, replay_dead_letters
from gaugeyard.ingest.metrics import DEAD_LETTERS, load_export_folder, load_payloads
from gaugeyard.plans.requests import nested_attribute_text
from gaugeyard.plans.sql import statement
from gaugeyard.plans.streams import payload_stream_ingest
from gaugeyard.sources.schemas import CORRECTIONS, PAYLOADS
from gaugeyard.store.wide import WideStore
from tests.builders import NOON, at, build_json_payload, create_dataframe
from tests.comparison import assert_rows_equal, collect_rows

JSON_FRAGMENTS = [*'[[]]{},:1- "', '"a"', '"]\\""', "NaN"]


def payloads(*bodies: str | None):
    return create_dataframe(
        [(i, NOON, body) for i, body in enumerate(bodies)], PAYLOADS
    )


def test_invalid_payload_stores_no_points_and_is_dead_lettered_unchanged(store):
    partially_valid_body = build_json_payload(summary={"dataPoints": [{"sum": "much"}]})
    assert load_payloads(
        store,
        payloads(
            build_json_payload(), partially_valid_body, None, build_json_payload()
        ),
    ) == {("metrics_shop", "m"): 2}
    assert_rows_equal(
        store.read(DEAD_LETTERS).select("payload_id", "body"),
        [(1, partially_valid_body), (2, None)],
    )


def test_export_line_ids_are_deterministic_and_dead_letters_record_source_file(
    spark, tmp_path
):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "a.jsonl").write_text(
        f"{build_json_payload()}\n{build_json_payload()}\n"
    )
    (export_dir / "b.jsonl").write_text(
        f"{{cut off\n{build_json_payload({'asDouble': 4.0})}\n"
    )
    stores = [WideStore(spark, str(tmp_path / name)) for name in ("first", "second")]
    for store in stores:
        load_export_folder(store, str(export_dir), NOON)
    first_df, second_df = (
        store.points().select("ts", "val", "arrival.request_id") for store in stores
    )
    assert_rows_equal(
        first_df.drop("request_id"), [(NOON, 1.5), (NOON, 1.5), (NOON, 4.0)]
    )
    assert_rows_equal(second_df, collect_rows(first_df))
    assert_rows_equal(
        stores[0].read(DEAD_LETTERS).select("file_name", "body"),
        [("b.jsonl", "{cut off")],
    )


def test_lines_are_ordered_by_file_name_and_position_regardless_of_input_splits(
    spark, store, tmp_path
):
    (tmp_path / "in").mkdir()
    first_line = build_json_payload({"attributes": [{"key": "first"}]})
    (tmp_path / "in/a +1.jsonl").write_text(
        "\n".join([first_line, *[build_json_payload()] * 40, "oops"])
    )
    (tmp_path / "in/a!.jsonl").write_text(
        "\n".join([*[build_json_payload()] * 60, "oops", "oops"])
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        load_export_folder(store, str(tmp_path / "in"), NOON)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert store.tables["metrics_shop", "m"].key_tags == ["first", "service.name"]
    request_ids_df = store.points().select("arrival.request_id")
    assert_rows_equal(request_ids_df, [(i,) for i in range(102) if i != 41])
    dead_letters_df = store.read(DEAD_LETTERS).select("file_name", "line_no")
    assert_rows_equal(
        dead_letters_df, [("a +1.jsonl", 42), ("a!.jsonl", 61), ("a!.jsonl", 62)]
    )


def test_dead_letter_replay_applies_latest_valid_correction_once(store):
    load_payloads(store, payloads(build_json_payload(), "oops", None, "{"))
    attempts = [
        (0, build_json_payload()),
        (1, build_json_payload()),
        (1, build_json_payload({"asDouble": 4})),
        (1, "no"),
        (2, "{}"),
        (3, "no"),
    ]
    rows = [
        (i, payload_id, at(99), body) for i, (payload_id, body) in enumerate(attempts)
    ]
    corrections_df = create_dataframe(
        [*rows, (9, None, at(99), build_json_payload())], CORRECTIONS
    )
    assert replay_dead_letters(store, corrections_df) == {("metrics_shop", "m"): 1}
    assert replay_dead_letters(store, corrections_df) == {}
    assert_rows_equal(store.points().select("ts", "val"), [(NOON, 1.5), (NOON, 4.0)])
    assert_rows_equal(store.read(RECOVERED_LETTERS), [(1, 2), (2, 4)])
    assert_rows_equal(store.read(DEAD_LETTERS).select("payload_id", "body"), [(3, "{")])
