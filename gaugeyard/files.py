"""Hadoop file system utilities and scratch directories on shared storage."""

import tempfile
import uuid
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Paths created by this process. Only these paths and their contents may be deleted.
_made_by_this_run: set[PurePosixPath] = set()


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(hadoop_conf)
        self.location = self._fs.makeQualified(self._path(location)).toString()

    @property
    def write_options(self) -> dict[str, str]:
        """Parquet write options for this file system.

        On a local disk Hadoop writes a checksum file for every file, each costing an extra process.
        Parquet has its own checksums, so the raw file system is used to skip these files.
        """
        if not self.location.startswith("file:"):
            return {}
        raw_fs_class = "org.apache.hadoop.fs.RawLocalFileSystem"
        return {"fs.file.impl": raw_fs_class, "fs.file.impl.disable.cache": "true"}

    def new_folder(self, prefix: str) -> str:
        """Return a unique path (``prefix`` plus a UUID) and register it as owned by this run."""
        path = f"{prefix}{uuid.uuid4().hex}"
        _made_by_this_run.add(PurePosixPath(path))
        return path

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under ``directory`` that match ``pattern``."""
        escaped_dir = "".join(
            "\\" + char if char in "\\*?[]{}" else char for char in directory
        )
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._path(f"{escaped_dir}/{pattern}")) or ()
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def size(self, path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under ``path``."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        directory, name = path.rsplit("/", 1)
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
        _made_by_this_run.add(PurePosixPath(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._path(path), epoch_millis, -1)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def discard(self, path: str, at_exit: bool = False) -> bool:
        """Delete ``path``, now or at exit, only if this run created it. Return True on success."""
        posix_path = PurePosixPath(path)
        if ".." in posix_path.parts or _made_by_this_run.isdisjoint(
            [posix_path, *posix_path.parents]
        ):
            return False
        if at_exit:
            return self._fs.deleteOnExit(self._path(path))
        _made_by_this_run.discard(posix_path)
        return self._fs.delete(self._path(path), True)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that all executors can access and that is deleted on exit."""
    fs = HadoopFileSystem(spark, _get_shared_dir(spark))
    scratch_dir = fs.new_folder(f"{fs.location}/{purpose}-")
    fs.make_folder(scratch_dir)
    fs.discard(scratch_dir, at_exit=True)
    return scratch_dir


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeyard-"))
    return sc.getCheckpointDir()
