"""Tests for table group commits, load idempotency and file cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from gaugeyard import files
from gaugeyard.files import CHECKPOINT_DIR, HadoopFileSystem, create_scratch_dir
from gaugeyard.store.group import TableLayout, LoadId, TableGroup
from tests.builders import list_parquet_files, create_dataframe, points
from tests.comparison import assert_rows_equal

NOTES_LAYOUT = TableLayout("notes", "text string, part int", partition_by=("part",))


def create_notes(*rows: tuple):
    return create_dataframe(list(rows), NOTES_LAYOUT.columns)


def reopen_table_group(tables: TableGroup) -> TableGroup:
    return TableGroup(tables.spark, tables.location)


def test_unwritten_table_reads_as_empty(tables):
    assert tables.read(NOTES_LAYOUT).dtypes == [("text", "string"), ("part", "int")]
    assert tables.read(NOTES_LAYOUT).isEmpty()


def test_transaction_commits_changes_atomically(tables):
    with tables.transaction(LoadId("first")):
        tables.append(NOTES_LAYOUT, create_notes(("a", 1)))
        tables.append(NOTES_LAYOUT, create_notes(("b", 2)))
        assert reopen_table_group(tables).read(NOTES_LAYOUT).isEmpty()
    assert_rows_equal(
        reopen_table_group(tables).read(NOTES_LAYOUT), [("a", 1), ("b", 2)]
    )
    assert reopen_table_group(tables).applied(LoadId("first"))
    assert not reopen_table_group(tables).applied(LoadId("first", batch_no=1))


def test_failed_transaction_rolls_back(tables):
    tables.append(NOTES_LAYOUT, create_notes(("a", 1)))
    with pytest.raises(ZeroDivisionError), tables.transaction(LoadId("failing")):
        tables.replace_partitions(NOTES_LAYOUT, create_notes(("b", 1)))
        raise ZeroDivisionError
    for table_group in (tables, reopen_table_group(tables)):
        assert_rows_equal(table_group.read(NOTES_LAYOUT), [("a", 1)])
        assert not table_group.applied(LoadId("failing"))
    assert tables.leftovers() == []


def test_replaced_files_from_current_run_are_deleted_and_other_partitions_preserved(
    tables,
):
    tables.append(NOTES_LAYOUT, create_notes(("a", 1), ("b", 2)))
    files_before = list_parquet_files(tables.location)
    tables.replace_partitions(NOTES_LAYOUT, create_notes(("c", 2)))
    assert_rows_equal(tables.read(NOTES_LAYOUT), [("a", 1), ("c", 2)])
    assert [
        path.parent.name for path in files_before & list_parquet_files(tables.location)
    ] == ["part=1"]
    assert tables.leftovers() == []


def test_replaced_files_from_previous_run_are_listed_but_not_deleted(
    tables, monkeypatch
):
    _, replaced_segment = tables.append(NOTES_LAYOUT, create_notes(("a", 1), ("b", 2)))
    files_before = list_parquet_files(tables.location)
    monkeypatch.setattr(files, "_made_by_this_run", set())
    tables.replace_partitions(NOTES_LAYOUT, create_notes(("c", 2)))
    assert_rows_equal(
        reopen_table_group(tables).read(NOTES_LAYOUT), [("a", 1), ("c", 2)]
    )
    assert files_before < list_parquet_files(tables.location)
    assert tables.leftovers() == tables.paths([replaced_segment])


def test_paths_not_created_by_current_run_are_never_deleted(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    owned_dir = fs.new_folder(f"{fs.location}/own-")
    assert not fs.discard(fs.location)
    assert not fs.discard(f"{owned_dir}/..")
    assert tmp_path.exists()


def test_stale_writer_is_rejected(tables):
    stale_writer = reopen_table_group(tables)
    tables.append(NOTES_LAYOUT, create_notes(("a", 1)))
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.append(NOTES_LAYOUT, create_notes(("b", 1)))
    assert_rows_equal(reopen_table_group(tables).read(NOTES_LAYOUT), [("a", 1)])


def test_location_supports_spaces_and_accents(spark, tmp_path):
    tables = TableGroup(spark, str(tmp_path / "café 50%"))
    tables.append(NOTES_LAYOUT, create_notes(("a", 1)))
    assert_rows_equal(reopen_table_group(tables).read(NOTES_LAYOUT), [("a", 1)])


def test_scratch_dir_is_created_under_session_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_dir.removeprefix("file:")).parent == Path(
        checkpoint_dir.removeprefix("file:")
    )


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}), "test")


def test_staged_files_are_compact_and_cleaned_up_on_failure(spark, tables):
    df = spark.range(20_000).selectExpr("id", "map('note', repeat('x', 1000)) AS tags")
    with pytest.raises(ZeroDivisionError), tables.staged(df) as staged_df:
        assert staged_df.where("length(tags.note) = 1000").count() == 20_000
        assert (
            0
            < sum(path.stat().st_size for path in list_parquet_files(tables.location))
            < 200_000
        )
        raise ZeroDivisionError
    assert not list_parquet_files(tables.location) and tables.leftovers() == []
