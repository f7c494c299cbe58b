"""Materialize or cache DataFrames for reuse in ways that tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from gaugeyard.files import HadoopFileSystem, create_scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back to truncate its lineage."""
    path = f"{create_scratch_dir(rows.sparkSession, 'rows')}/table"
    rows.write.options(
        **HadoopFileSystem(rows.sparkSession, path).write_options
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on disk only within a ``with`` block, leaving executor memory for tasks."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
