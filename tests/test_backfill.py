"""A backfill changes only rows that conflict with its batch, and writes validate their row counts."""

import pytest
from gaugeyard.ingest.backfill import backfill
from gaugeyard.ingest.metrics import load_requests
from gaugeyard.operators.routing import get_accepted_points
from gaugeyard.store.wide import WideStore
from tests.builders import (
    at,
    list_parquet_files,
    build_resource_metrics,
    build_gauge,
    point,
    points,
    build_request,
    requests,
)
from tests.comparison import assert_rows_equal

SHOP_TAGS = {"db": "metrics_shop", "service.name": "shop"}


def create_single_point_batch(val: float, host: str, request_id: int = 5):
    return requests(
        build_request(
            request_id,
            build_resource_metrics(build_gauge("m", point(val, minute=0)), host=host),
        )
    )


def read_stored_points(store: WideStore):
    return store.points().selectExpr("tags.host", "ts", "val")


def test_backfill_of_another_host_preserves_points_with_same_write_time(store):
    load_requests(
        store,
        requests(
            build_request(
                1,
                build_resource_metrics(
                    build_gauge("m", *map(point, (1, 2, 2))), host="a"
                ),
            )
        ),
    )
    backfill(store, create_single_point_batch(9.0, "b"))
    assert_rows_equal(
        read_stored_points(store).drop("ts"),
        [("a", 1.0), ("a", 2.0), ("a", 2.0), ("b", 9.0)],
    )


def test_backfill_matches_stored_rows_by_tags_without_converting_to_maps(
    store, monkeypatch
):
    def build_gauge_request(
        request_id: int, val: float, tags: dict, fields: dict
    ) -> dict:
        return build_request(
            request_id,
            build_resource_metrics(
                build_gauge("m", point(val, tags, minute=0), fields=fields)
            ),
        )

    backfill(
        store,
        requests(
            build_gauge_request(1, 1.0, {"k": "x"}, {}),
            build_gauge_request(2, 2.0, {}, {"k": "x"}),
        ),
    )
    with monkeypatch.context() as patch:
        patch.setattr(store, "points", lambda *_: pytest.fail("read in long form"))
        later_requests = build_gauge_request(
            3, 3.0, {"new": ""}, {"k": "y"}
        ), build_gauge_request(4, 4.0, {"new": "x"}, {})
        backfill(store, requests(*later_requests))
    result_df = store.points().selectExpr(
        "val", "tags.k", "tags.new", "fields.k AS field"
    )
    assert_rows_equal(
        result_df,
        [(1.0, "x", None, None), (3.0, None, None, "y"), (4.0, None, "x", None)],
    )


def test_write_with_row_count_mismatch_is_not_committed(spark, store):
    load_requests(store, create_single_point_batch(1.0, "a"))
    with pytest.raises(RuntimeError, match="wrote 1 rows instead of 2"):
        store.write_points(
            get_accepted_points(create_single_point_batch(2.0, "a")),
            {("metrics_shop", "m"): 2},
        )
    assert (
        WideStore(spark, store.location).points().count()
        == len(list_parquet_files(store.location))
        == 1
    )


def test_load_without_rejected_rows_writes_only_metric_tables(store, monkeypatch):
    written_layouts, original_write = [], store.write
    monkeypatch.setattr(
        store,
        "write",
        lambda *args: written_layouts.append(args[0].name) or original_write(*args),
    )
    load_requests(store, create_single_point_batch(1.0, "a"))
    assert written_layouts == ["tables"]
