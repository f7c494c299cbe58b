"""Atomic commits across Parquet tables that share a location.

A load modifies many tables, and plain Parquet folders cannot be updated atomically. Nothing is
therefore overwritten in place: Spark writes each change to a new folder, and a small commit file
then lists the live folders. A job that fails before its commit has no visible effect, and a rerun
is detected by its load ID in the commit. Each location supports only one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from gaugeyard.files import HadoopFileSystem
from gaugeyard.operators.bounded import collect_metadata


@dataclass(frozen=True)
class TableLayout:
    """A table's name, DDL schema and partition columns.

    Partition values must be non-null dates, integers or strings without special characters.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


class Segment(str):
    """The path of one write's output for one partition, e.g. ``rollup/write=w1f/day=2025-03-10``."""

    @property
    def values(self) -> dict[str, str]:
        """The partition values by column, including the write ID under 'write'."""
        return dict(part.split("=", 1) for part in self.split("/")[1:])

    def day(self, column: str = "day") -> date:
        """Return the value of a date partition column."""
        return date.fromisoformat(self.values[column])

    @property
    def partition_path(self) -> str:
        """The path suffix shared by all segments in the same partition."""
        return "/".join(self.split("/")[2:])

    @property
    def write_path(self) -> str:
        """The path prefix shared by all segments from the same write."""
        return "/".join(self.split("/")[:2])


class LoadId(NamedTuple):
    """Idempotency key for a load. A stream uses one name with increasing batch numbers."""

    name: str
    batch_no: int = 0


class TableGroup:
    """A snapshot of the tables at ``location``, loaded from the latest commit on construction.

    ``properties`` holds small JSON values of job metadata, which are saved with each commit.
    """

    properties: dict

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, location)
        self.location = self._files.location
        self._written: list[Segment] | None = None
        self._read_commit()

    def applied(self, load_id: LoadId | None) -> bool:
        """Return whether the load has already been applied."""
        return (
            load_id is not None
            and self._loads.get(load_id.name, -1) >= load_id.batch_no
        )

    def segments(self, layout: TableLayout) -> list[Segment]:
        """Return a table's live segments."""
        return [
            segment for segment in self._live if segment.startswith(f"{layout.name}/")
        ]

    def segments_like(self, layout: TableLayout, df: DataFrame) -> list[Segment]:
        """Return the segments whose partition values appear in ``df``."""
        return self._matching(layout, df, layout.partition_by)

    def segments_holding(
        self,
        layout: TableLayout,
        keys_df: DataFrame,
        candidates: Sequence[Segment] | None = None,
    ) -> list[Segment]:
        """Return the segments that may contain a key from ``keys_df``, based on key hashes."""
        key_hash = xxhash64(*keys_df.columns).alias("_hash")
        df = self.scan(layout, layout.schema.add("write", "string"), candidates)
        matched_df = df.select("*", key_hash).join(
            keys_df.select(key_hash), "_hash", "semi"
        )
        return self._matching(layout, matched_df, ("write", *layout.partition_by))

    def read(
        self, layout: TableLayout, segments: Sequence[Segment] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given segments."""
        schema = layout.schema
        return self.scan(layout, schema, segments).select(*schema.names)

    def scan(
        self,
        layout: TableLayout,
        schema: StructType | str,
        segments: Sequence[Segment] | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read a table like :meth:`read`, but with a caller-supplied schema."""
        paths = self.paths(self.segments(layout) if segments is None else segments)
        reader = self.spark.read.format(file_format).schema(schema)
        if paths:
            reader = reader.option("basePath", f"{self.location}/{layout.name}")
        return reader.load(paths)

    def paths(self, segments: Iterable[str]) -> list[str]:
        return [f"{self.location}/{segment}" for segment in segments]

    @contextmanager
    def transaction(self, load_id: LoadId | None = None) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back on failure. Transactions may nest."""
        if load_id:
            self._loads[load_id.name] = load_id.batch_no
        if self._written is not None:
            yield
            return
        previous_segments, self._written = self._live, []
        try:
            yield
            # A commit that raises may still have succeeded, so rollback must keep new files from here on.
            written_segments, self._written = self._written, []
            self._write_commit()
        except BaseException:
            self._read_commit()
            self._discard_unused(self._written)
            raise
        finally:
            self._written = None
        self._discard_unused([*previous_segments, *written_segments])

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``df`` in a staging folder for the duration of the block.

        Spark's cache stores maps uncompressed, whereas Parquet dictionary-encodes repeated tags.
        """
        folder = self._files.new_folder(f"{self.location}/staging/write=w")
        try:
            df.write.options(**self._files.write_options).parquet(folder)
            yield df.sparkSession.read.schema(df.schema).parquet(folder)
        finally:
            self._files.discard(folder)

    def append(self, layout: TableLayout, df: DataFrame) -> list[Segment]:
        """Append rows to a table, rebalancing to keep file sizes even despite partition skew."""
        return self.write(
            layout, df.to(layout.schema).hint("rebalance", *layout.partition_by)
        )

    def write(
        self, layout: TableLayout, df: DataFrame, *subpartition_cols: str
    ) -> list[Segment]:
        """Append rows without a shuffle, partitioning each segment by ``subpartition_cols``."""
        with self.transaction():
            folder = self._files.new_folder(f"{self.location}/{layout.name}/write=w")
            writer = df.write.options(**self._files.write_options)
            writer.partitionBy(*layout.partition_by, *subpartition_cols).parquet(folder)
            glob_parts = [folder.removeprefix(f"{self.location}/")]
            glob_parts += [f"{name}=*" for name in layout.partition_by]
            new_segments = [
                Segment(path)
                for path in self._files.glob(self.location, "/".join(glob_parts))
            ]
            if not new_segments:
                self._files.discard(folder)
            self._written += new_segments
            self._live = self._live + new_segments
        return new_segments

    def drop(self, segments: Iterable[Segment]) -> None:
        """Remove segments from their tables."""
        with self.transaction():
            dropped = set(segments)
            self._live = [segment for segment in self._live if segment not in dropped]

    def replace(
        self, layout: TableLayout, segments: Iterable[Segment], df: DataFrame
    ) -> None:
        """Atomically replace ``segments`` with ``df``, which may be derived from them."""
        with self.transaction():
            self.append(layout, df)
            self.drop(segments)

    def replace_partitions(self, layout: TableLayout, df: DataFrame) -> list[Segment]:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        with self.transaction():
            previous_segments = self.segments(layout)
            new_segments = self.append(layout, df)
            overwritten_partitions = {
                segment.partition_path for segment in new_segments
            }
            self.drop(
                segment
                for segment in previous_segments
                if segment.partition_path in overwritten_partitions
            )
        return new_segments

    def leftovers(self) -> list[str]:
        """List orphaned folders: dropped segments and the output of failed jobs.

        Each run cleans up the unused files it wrote or dropped. Files from other runs are only listed
        here, to be deleted by the operator once no reader or writer is using the location.
        """
        live_segments = set(self._live)
        live_ancestors = {
            s[:end] for s in live_segments for end, char in enumerate(s) if char == "/"
        }
        orphaned = []
        pending = self._files.glob(self.location, "*/write=*")
        while pending:
            path = pending.pop()
            if path in live_ancestors:
                pending += self._files.glob(self.location, f"{path}/*=*")
            elif path not in live_segments:
                orphaned.append(path)
        return self.paths(sorted(orphaned))

    def leftover_size(self) -> tuple[int, int]:
        """Return the file count and total bytes of the orphaned folders from :meth:`leftovers`."""
        sizes = [self._files.size(path) for path in self.leftovers()]
        return sum(n_files for n_files, _ in sizes), sum(
            n_bytes for _, n_bytes in sizes
        )

    def _matching(
        self, layout: TableLayout, df: DataFrame, partition_cols: Sequence[str]
    ) -> list[Segment]:
        segments = self.segments(layout)
        if not segments:
            return []
        partitions_df = df.select(
            *(col(name).cast("string") for name in partition_cols)
        ).distinct()
        partition_values = {
            tuple(row) for row in collect_metadata(partitions_df, "partitions")
        }
        return [
            s
            for s in segments
            if tuple(s.values[name] for name in partition_cols) in partition_values
        ]

    def _discard_unused(self, segments: Iterable[Segment]) -> None:
        live_segments = set(self._live)
        live_writes = {segment.write_path for segment in live_segments}
        unused_segments = set(segments) - live_segments
        folders = {
            s if s.write_path in live_writes else s.write_path for s in unused_segments
        }
        for path in self.paths(folders):
            self._files.discard(path)

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/_commits/{version:012d}.json"

    def _latest_version(self) -> int:
        commit_files = self._files.glob(f"{self.location}/_commits", "[0-9]*.json")
        return int(commit_files[-1].removesuffix(".json")) if commit_files else 0

    def _read_commit(self) -> None:
        self._version = self._latest_version()
        commit_json = (
            self._files.read_text(self._commit_path(self._version))
            if self._version
            else "{}"
        )
        self._restore(json.loads(commit_json))

    def _write_commit(self) -> None:
        if self._latest_version() != self._version:
            raise RuntimeError(f"another writer has changed {self.location}")
        self._files.create_text(
            self._commit_path(self._version + 1), json.dumps(self._state())
        )
        self._version += 1
        # Keep the previous commit, since a reader may be about to open it.
        self._files.discard(self._commit_path(self._version - 2))

    def _state(self) -> dict:
        """Build the commit state, dictionary-encoding partition paths since most writes share them."""
        partition_ids, writes = {}, defaultdict(list)
        for segment in self._live:
            partition_id = partition_ids.setdefault(
                segment.partition_path, len(partition_ids)
            )
            writes[segment.write_path].append(partition_id)
        return {
            "properties": self.properties,
            "loads": self._loads,
            "partitions": list(partition_ids),
            "writes": writes,
        }

    def _restore(self, state: dict) -> None:
        self.properties = state.get("properties", {})
        self._loads: dict[str, int] = state.get("loads", {})
        self._live = [
            Segment(f"{write_path}/{state['partitions'][partition_id]}".rstrip("/"))
            for write_path, partition_ids in state.get("writes", {}).items()
            for partition_id in partition_ids
        ]
