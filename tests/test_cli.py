"""End-to-end tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from gaugeyard import files
from gaugeyard.cli import main
from gaugeyard.plans.index import discover_jobs
from gaugeyard.sources.schemas import CORRECTIONS, PAYLOADS
from gaugeyard.store.group import TableGroup
from gaugeyard.streaming.live_tables import read_latest_values
from tests.builders import (
    NOON,
    REQUEST_SCHEMA,
    build_json_payload,
    build_resource_metrics,
    build_gauge,
    point,
    build_request,
    write_parquet,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object) -> list[dict]:
        main([str(arg) for arg in args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def inbox(spark, tmp_path):
    request_rows = [
        build_request(
            1,
            build_resource_metrics(
                build_gauge(
                    "m", point(1, minute=-5), point(2, {"late": "x"}, minute=-5)
                )
            ),
        )
    ]
    write_parquet(tmp_path / "inbox/a.parquet", request_rows, REQUEST_SCHEMA)
    return tmp_path / "inbox"


def counted(n_rows: int) -> list[dict]:
    return [{"db": "metrics_shop", "table": "m", "rows": n_rows}]


def test_store_lifecycle_from_initial_load_to_expiry(spark, run, inbox, tmp_path):
    store_path = tmp_path / "store"
    output_path = tmp_path / "answer"
    load_args = [
        "load",
        inbox,
        store_path,
        "--reject-late-tags",
        "--partitions=1",
        "--load-id=first",
    ]
    assert run(*load_args) == counted(1)
    assert run(*load_args) == []
    assert run("replay", store_path) == counted(1)
    run("stream", inbox, store_path, tmp_path / "checkpoint")
    assert run("compact", store_path, "--before=2025-03-11") == [{"segments": 3}]

    statement = "SELECT sum(val) AS total FROM m WHERE late = :late"
    run(
        "sql",
        store_path,
        "metrics_shop",
        statement,
        '--bind={"late": "x"}',
        "--output",
        output_path,
    )
    assert_rows_equal(spark.read.parquet(str(output_path)), [(4.0,)])

    assert run("expire", store_path, "--now=2025-03-12") == counted(4)
    assert run("leftovers", store_path) == []
    assert list(run("describe", store_path)[0]["columns"]) == ["service.name", "late"]


def test_loads_json_from_payload_table_and_json_lines(run, tmp_path):
    payload = {"payload_id": 1, "received_at": NOON, "body": build_json_payload()}
    write_parquet(tmp_path / "payloads/a.parquet", [payload], PAYLOADS)
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/a.jsonl").write_text(build_json_payload())
    for input_format in ("payloads", "lines"):
        assert run(
            "load",
            tmp_path / input_format,
            tmp_path / "store",
            "--format",
            input_format,
        ) == counted(1)


def test_backfill_and_live_tables(spark, run, inbox, tmp_path):
    assert run("backfill", inbox, tmp_path / "store", "--until=2025-03-10") == []
    assert run("backfill", inbox, tmp_path / "store", "--since=2025-03-10") == counted(
        2
    )
    run(
        "follow",
        inbox,
        tmp_path / "live",
        tmp_path / "checkpoint",
        "--table=latest-values",
    )
    assert read_latest_values(TableGroup(spark, str(tmp_path / "live"))).count() == 2


def test_adopt_spans_and_job_commands(spark, run, awkward_dir, tmp_path):
    def get_table_path(name: str) -> str:
        return f"{awkward_dir}/{name}.parquet"

    for command, source_table, config_table in [
        ("adopt", "stored_points", "store_tables"),
        ("spans", "trace_spans", "span_rules"),
    ]:
        report = run(
            command,
            get_table_path(source_table),
            get_table_path(config_table),
            tmp_path / command,
        )
        assert (
            sum(line["rows"] for line in report)
            == spark.read.parquet(get_table_path(source_table)).count()
        )
    run("job", "readings_lookup", awkward_dir, "--output", tmp_path / "answer")
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 6


def test_unmatched_spans_are_routed_to_configured_fallback_table(
    run, awkward_dir, tmp_path
):
    input_paths = (
        f"{awkward_dir}/trace_spans.parquet",
        f"{awkward_dir}/span_rules.parquet",
    )
    fallback_args = "--fallback-table=rest", "--fields", "zone", "--dimensions"
    run("spans", *input_paths, tmp_path, "--scope=kind", *fallback_args)
    (table,) = run("describe", tmp_path)
    assert (table["metric"], list(table["columns"])) == (
        "rest",
        ["trace_id", "span_id", "zone"],
    )


def test_documented_jobs_match_discovered_jobs():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) == set(
        discover_jobs()
    )


def test_expire_reports_leftover_files_from_previous_run(
    run, inbox, tmp_path, monkeypatch
):
    run("load", inbox, tmp_path / "store")
    file_sizes = [
        path.stat().st_size for path in (tmp_path / "store").rglob("*.parquet")
    ]
    monkeypatch.setattr(files, "_made_by_this_run", set())
    expiry_report, leftover_report = run(
        "expire", tmp_path / "store", "--now=2025-03-12"
    )
    assert [expiry_report] == counted(2)
    assert leftover_report["leftover_files"] >= len(file_sizes) and leftover_report[
        "leftover_bytes"
    ] == sum(file_sizes)


def test_rekey_audit_export_correct_and_insert(spark, run, inbox, tmp_path):
    store_path = tmp_path / "store"
    output_path = tmp_path / "answer"
    run("load", inbox, store_path)
    assert run(
        "rekey", store_path, "metrics_shop", "m", "--key-tags", "late"
    ) == counted(2)
    run(
        "audit",
        inbox,
        store_path,
        tmp_path / "findings",
        "--output",
        tmp_path / "audit",
    )
    assert spark.read.parquet(str(tmp_path / "audit")).first().n_missing == 0
    assert run("export", store_path, tmp_path / "lines")[0]["n_exported"] == 2

    (tmp_path / "lines/z.jsonl").write_text("not JSON")
    run(
        "stream",
        tmp_path / "lines",
        store_path,
        tmp_path / "checkpoint",
        "--format=lines",
        "--compact",
    )
    correction = {"correction_id": 1, "payload_id": 1, "body": build_json_payload()}
    corrections_path = write_parquet(
        tmp_path / "corrections.parquet", [correction], CORRECTIONS
    )
    run("correct", corrections_path, store_path)
    batch_path = write_parquet(tmp_path / "batch.parquet", [{"n": 5}], "n int")
    run(
        "insert",
        batch_path,
        store_path,
        "plant",
        "t",
        '--columns=[{"name": "n", "data_type": "int"}]',
    )
    statement = "SELECT count(*) >= 2, max(n) FROM metrics_shop.m, plant.t HAVING min(ts) > '2026'"
    run("sql", store_path, statement, "--output", output_path, "--now")
    assert_rows_equal(spark.read.parquet(str(output_path)), [(True, 5)])
