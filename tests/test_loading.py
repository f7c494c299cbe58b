"""Tests for loading requests and spans into wide tables."""

import math

import pytest

from gaugeyard.ingest.backfill import backfill
from gaugeyard.ingest.metrics import LoadOptions, load_requests
from gaugeyard.ingest.quarantine import QUARANTINE, replay_quarantine
from gaugeyard.ingest.spans import SPAN_DATABASE, SpanStore, export_spans
from gaugeyard.operators.routing import get_accepted_points
from gaugeyard.operators.span_routing import SpanRules, Target
from gaugeyard.sources.schemas import SPANS
from gaugeyard.store.group import LoadId
from gaugeyard.store.wide import WideStore
from tests.builders import (
    NOON,
    at,
    list_parquet_files,
    build_resource_metrics,
    create_dataframe,
    build_gauge,
    point,
    build_request,
    requests,
)
from tests.comparison import assert_rows_equal, collect_rows

SHOP_DB = "metrics_shop"


def test_load_keeps_first_metric_per_name_and_skips_entries_without_service(store):
    first_entry = build_resource_metrics(
        build_gauge(
            "cpu",
            point(0.5, {"idle": True}),
            point(0.25, {"idle": ""}),
            fields={"by": "sdk"},
        ),
        {"name": "ghost"},
        build_gauge("cpu", point(99.0)),
        build_gauge("ghost", point(98.0)),
        {"name": "hits", "sum": {"data_points": [point(7)]}},
        {"name": "wait", "histogram": {"data_points": [{"sum": 12.5}, {"count": 3}]}},
        zone="",
    )
    entry_without_service = build_resource_metrics(
        build_gauge("cpu", point(97.0, {"service.name": "shop"})), service=""
    )
    batch_df = requests(
        build_request(
            1,
            first_entry,
            build_resource_metrics(build_gauge("cpu", point(math.nan))),
            entry_without_service,
        )
    )

    assert load_requests(store, batch_df) == {
        (SHOP_DB, "cpu"): 3,
        (SHOP_DB, "hits"): 1,
        (SHOP_DB, "wait"): 2,
    }
    cpu_df = store.table(SHOP_DB, "cpu")
    assert cpu_df.columns == ["ts", "val", "idle", "service.name", "by"]
    assert_rows_equal(
        cpu_df.drop("ts"),
        [
            (0.5, "true", "shop", "sdk"),
            (0.25, "", "shop", "sdk"),
            (math.nan, "", "shop", ""),
        ],
    )
    assert_rows_equal(
        store.table(SHOP_DB, "wait").select("ts", "val"), [(NOON, 12.5), (NOON, 0.0)]
    )


def test_schema_evolution_adds_columns_and_preserves_files_key_and_settings(
    spark, store
):
    initial_df = requests(
        build_request(1, build_resource_metrics(build_gauge("m", point(1.0))))
    )
    load_requests(store, initial_df, LoadOptions(partitions=2, ttl_hours=0))
    initial_files = list_parquet_files(store.location)

    store = WideStore(spark, store.location)
    evolved_df = requests(
        build_request(
            2,
            build_resource_metrics(
                build_gauge("m", point(2.0, {"tier": "gold"}), fields={"rev": 2})
            ),
        )
    )
    load_requests(store, evolved_df, LoadOptions(partitions=9, ttl_hours=1))

    table = store.tables[SHOP_DB, "m"]
    assert (table.key_tags, table.partitions, table.ttl_hours) == (
        ["service.name"],
        2,
        24,
    )
    assert initial_files < list_parquet_files(store.location)
    result_df = store.table(SHOP_DB, "m").select("val", "rev", "tier")
    assert_rows_equal(result_df, [(1.0, "", ""), (2.0, "2", "gold")])
    assert_rows_equal(result_df.where("tier = ''"), [(1.0, "", "")])


def test_arbitrary_names_are_accepted_without_collisions(store):
    names = [
        "a.b",
        "a_b",
        "A.B",
        "",
        "../up",
        "`; DROP",
        "温度",
        "x" * 400,
        "bucket",
        "c0",
    ]
    metrics = [
        build_gauge(name, point(1.0, {key: key + "!" for key in names}))
        for name in names
    ]
    load_requests(
        store,
        requests(
            build_request(
                1,
                *(
                    build_resource_metrics(*metrics, service=service)
                    for service in ("s", "S")
                ),
            )
        ),
    )
    assert len(store.tables) == 2 * len(names)
    for name in ("", "x" * 400):
        table_df = store.table("metrics_S", name)
        (row,) = collect_rows(table_df)
        tag_values = dict(zip(table_df.columns[2:], row[2:], strict=True))
        assert tag_values == {key: key + "!" for key in names} | {"service.name": "S"}


def test_store_supports_tables_of_very_different_widths(store):
    wide_tags = {f"k{i}": str(i) for i in range(90)}
    resource_metrics = build_resource_metrics(
        build_gauge("wide", point(1, wide_tags)), build_gauge("m", point(2))
    )
    load_requests(store, requests(build_request(1, resource_metrics)))
    service_tags = {"service.name": "shop"}
    assert_rows_equal(
        store.points().select("metric", "tags"),
        [("wide", wide_tags | service_tags), ("m", service_tags)],
    )


def test_key_can_be_tag_in_one_row_and_field_in_another(store):
    gauge_with_tag = build_gauge("m", point(1, {"k": "t"}))
    gauge_with_field = build_gauge("m", point(2), fields={"k": "f"})
    load_requests(
        store,
        requests(
            build_request(
                1,
                build_resource_metrics(gauge_with_tag),
                build_resource_metrics(gauge_with_field),
            )
        ),
    )
    assert_rows_equal(
        store.table(SHOP_DB, "m").select("val", "k"), [(1.0, "t"), (2.0, "f")]
    )
    assert_rows_equal(
        store.points().selectExpr("tags.k", "fields.k"), [("t", None), (None, "f")]
    )


def test_load_is_idempotent_only_with_load_id(store):
    batch_df = requests(
        build_request(
            1,
            build_resource_metrics(
                build_gauge("m", point(1.0), point(2.0, {"ts": "x"}))
            ),
        )
    )
    for load_id in (LoadId("monday"), LoadId("monday"), None):
        load_requests(store, batch_df, load=load_id)
    assert (store.points().count(), store.read(QUARANTINE).count()) == (2, 2)


@pytest.mark.parametrize("options", [{"partitions": 0}, {"ttl_hours": -1}])
def test_invalid_load_options_are_rejected(options):
    with pytest.raises(ValueError):
        LoadOptions(**options)


def create_batch_with_invalid_points():
    data_points = (
        point(1),
        point(2.0, {"late": ""}),
        point(3.0),
        point(4.0, {"val": "x"}),
        point(5.0),
    )
    return requests(
        build_request(
            1,
            build_resource_metrics(build_gauge("m", *data_points)),
            build_resource_metrics(build_gauge("m", point(6.0))),
        )
    )


@pytest.mark.parametrize(
    ("rule", "stored", "quarantined"),
    [
        ("int_as_zero", [0, 2, 3, 5, 6], {4: "reserved_key"}),
        ("reject_late_tags", [1, 3, 5, 6], {2: "late_tag", 4: "reserved_key"}),
        ("abandon_entry", [1, 2, 3, 6], {4: "reserved_key", 5: "abandoned"}),
    ],
)
def test_strict_rules_can_be_enabled_independently(store, rule, stored, quarantined):
    load_requests(
        store, create_batch_with_invalid_points(), LoadOptions(**{rule: True})
    )
    assert (
        sorted(val for (val,) in collect_rows(store.points().select("val"))) == stored
    )
    assert (
        dict(collect_rows(store.read(QUARANTINE).select("val", "reason")))
        == quarantined
    )


def test_quarantine_replay_recovers_all_but_reserved_key_conflicts_and_is_idempotent(
    store,
):
    load_requests(
        store,
        create_batch_with_invalid_points(),
        LoadOptions(reject_late_tags=True, abandon_entry=True),
    )
    assert "late" not in store.tables[SHOP_DB, "m"].columns

    assert replay_quarantine(store) == {(SHOP_DB, "m"): 3}
    assert_rows_equal(
        store.read(QUARANTINE).select("val", "reason"), [(4.0, "reserved_key")]
    )
    assert list(store.tables[SHOP_DB, "m"].columns) == ["service.name", "late"]
    assert store.tables[SHOP_DB, "m"].key_tags == ["service.name"]

    files_before = list_parquet_files(store.location)
    assert replay_quarantine(store) == {}
    assert list_parquet_files(store.location) == files_before


def test_backfill_keeps_latest_arrival_regardless_of_load_order(store):
    yesterday_minute = -24 * 60
    batch_df = requests(
        build_request(
            1,
            build_resource_metrics(build_gauge("m", point(1.0, minute=0), point(5.0))),
        ),
        build_request(
            2,
            build_resource_metrics(
                build_gauge(
                    "m", point(2.0, minute=0), point(7.0, minute=yesterday_minute)
                )
            ),
            minute=9,
        ),
    )
    backfill(store, batch_df, since=at(5))
    unaffected_files = {
        path for path in list_parquet_files(store.location) if "2025-03-09" in str(path)
    }
    for _ in range(2):
        backfill(store, batch_df, until=at(5))
    assert_rows_equal(
        store.points().select("ts", "val"), [(NOON, 2.0), (at(yesterday_minute), 7.0)]
    )
    assert unaffected_files and unaffected_files < list_parquet_files(store.location)


def test_spans_are_routed_to_one_wide_table_per_target(spark, tmp_path):
    rules = SpanRules(
        "name", (("query", Target("db", ("zone", "span_id"), ("zone", "text"))),)
    )
    base_span = {
        "trace_id": "t",
        "resource_attrs": {"service.name": "shop", "zone": "north"},
    }
    spans = [
        base_span
        | {
            "span_id": "1",
            "name": "query",
            "attributes": {"zone": "", "text": "SELECT 1"},
        },
        base_span | {"span_id": "2", "name": "query", "ts": NOON},
        base_span | {"span_id": "3", "name": "Query"},
    ]
    store = SpanStore(spark, str(tmp_path))
    assert export_spans(store, create_dataframe(spans, SPANS), rules) == {
        "db": 2,
        "spans": 1,
    }
    table_df = store.table(SPAN_DATABASE, "db")
    assert table_df.columns == ["ts", "trace_id", "span_id", "zone", "text"]
    assert_rows_equal(
        table_df, [(None, "t", "1", "", "SELECT 1"), (NOON, "t", "2", "north", "")]
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: SpanRules("resource.zone"),
        lambda: SpanRules("name", (("a", Target("one")), ("a", Target("two")))),
        lambda: Target("t", dimensions=("zone", "zone")),
        lambda: Target("t", fields=("text", "text")),
    ],
)
def test_span_rules_reject_unknown_scopes_and_duplicates(make):
    with pytest.raises(ValueError):
        make()


def test_large_entry_is_deduplicated_to_first_metric_per_name(spark):
    metrics = (build_gauge(f"m{i % 30_000}", point(i)) for i in range(40_000))
    accepted_df = get_accepted_points(
        requests(build_request(1, build_resource_metrics(*metrics)))
    )
    assert_rows_equal(
        accepted_df.selectExpr("count(*)", "max(val)"), [(30_000, 29_999.0)]
    )
