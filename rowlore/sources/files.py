"""Utilities for directories and scratch tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Vectors are unique and never filtered on, so dictionary encoding and column statistics only add overhead.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary#vector": "false",
    "parquet.column.statistics.enabled#vector": "false",
}
FORMAT_OPTIONS = {"parquet": PARQUET_OPTIONS, "csv": {"header": "true"}}

_created_in_this_run: set[str] = set()
_scoped_scratch_folders: ContextVar[list["Folder"] | None] = ContextVar(
    "scratch_of_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowlore-"))
    return sc.getCheckpointDir()


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table on shared storage, so that it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics.
    """
    folder = Folder.scratch(rows.sparkSession, "table")
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    rows.write.options(**PARQUET_OPTIONS).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in this context. They must not be read afterwards."""
    folders: list[Folder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.discard()


@dataclass(frozen=True)
class Folder:
    """A directory path or URI bound to a Spark session. ``folder / "name"`` returns a subdirectory."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Return a unique scratch directory under the checkpoint root."""
        return (cls(spark, get_checkpoint_root(spark)) / "rowlore").fresh(f"{prefix}-")

    @classmethod
    def for_job(cls, spark: SparkSession, output_path: str | None) -> "Folder":
        """Return the given output directory, or a new scratch directory if none is given."""
        return (
            cls(spark, str(output_path)) if output_path else cls.scratch(spark, "job")
        )

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._hadoop_path(self.path).getParent().toString() or "."
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients that don't share Spark's default file system."""
        return (
            self._file_system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def fresh(self, prefix: str) -> "Folder":
        """Return a uniquely named subdirectory."""
        child = self / f"{prefix}{uuid.uuid4().hex[:16]}"
        _created_in_this_run.add(child.path)
        return child

    def discard(self) -> bool:
        """Delete this directory only if the current run created it with ``fresh``."""
        if self.path not in _created_in_this_run:
            return False
        _created_in_this_run.remove(self.path)
        self._file_system.delete(self._hadoop_path(self.path), True)
        return True

    def move_to(self, target: "Folder") -> None:
        """Move this directory to ``target``, which must not exist."""
        source = self._hadoop_path(self.path)
        destination = self._hadoop_path(target.path)
        self._file_system.mkdirs(destination.getParent())
        if self._file_system.exists(destination) or not self._file_system.rename(
            source, destination
        ):
            raise OSError(f"{self} couldn't become {target}.")

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._file_system.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Fails if it already exists."""
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._file_system.rename(
            temp_path, self._entry(name)
        ):
            raise FileExistsError(f"{self / name} was written by someone else.")

    def _entry(self, name: str):
        return self._hadoop_path(self.path, name)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
