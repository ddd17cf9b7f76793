"""Incremental output tables with atomic, idempotent writes.

Spark's ``append`` mode duplicates rows when a write is retried, and ``overwrite`` deletes the old
rows before the new ones exist. Here each write goes to its own directory, and a small versioned
manifest then lists the committed directories. Readers use the latest manifest, so they never see a
partial write. A table supports one writer at a time. For one-shot outputs, see ``reports``.
"""

import bisect
import itertools
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowlore import settings
from rowlore.sources.files import FORMAT_OPTIONS, Folder

WRITE_COLUMN = "write_id"


class Step(NamedTuple):
    """Idempotency key for a writer's unit of work, such as a micro-batch. A table applies each step only once."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    writes: dict[str, dict] = field(default_factory=dict)
    last_steps: dict[str, int] = field(default_factory=dict)
    file_format: str = "parquet"


class OutputTable:
    """A table made up of the committed Parquet or CSV writes in a directory.

    Readers only need ``folder``; ``partition_by`` and ``file_format`` apply to writes.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.folder = folder
        self._partition_by = list(partition_by)
        self._format = file_format
        self._manifests = folder / "_commits"
        self._known = _Manifest()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._newest().version

    @property
    def writes(self) -> dict[str, dict]:
        """The active write ids, oldest first, mapped to their writer-supplied metadata."""
        return self._newest().writes

    @property
    def exists(self) -> bool:
        return bool(self.writes)

    def writes_since(self, version: int) -> list[str]:
        """Return the ids of the active writes added after the given version."""
        previous_writes = self._manifest(version).writes if version > 0 else {}
        return [write_id for write_id in self.writes if write_id not in previous_writes]

    def last_step(self, writer: str) -> int:
        """Return the writer's last committed step number, or -1 if there is none."""
        return self._newest().last_steps.get(writer, -1)

    def has_done(self, step: Step | None) -> bool:
        return step is not None and self.last_step(step.writer) >= step.number

    def append(
        self, df: DataFrame, step: Step | None = None, facts: Mapping | None = None
    ) -> "OutputTable":
        """Append rows and merge the schemas. Columns missing from a write are read as null."""
        if not self.has_done(step):
            writes = self.writes
            existing_fields = self._schema().fields if writes else []
            schema = StructType(
                [
                    *df.schema,
                    *(
                        column
                        for column in existing_fields
                        if column.name not in df.columns
                    ),
                ]
            )
            self.commit(writes | {self.stage(df): dict(facts or {})}, schema, step)
        return self

    def replace(
        self, df: DataFrame, step: Step | None = None, facts: Mapping | None = None
    ) -> "OutputTable":
        """Overwrite the table with ``df``. DataFrames read from earlier versions remain valid."""
        if not self.has_done(step):
            self._newest()
            self.commit({self.stage(df): dict(facts or {})}, df.schema, step)
        return self

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` without making it visible to readers, and return the write id for ``commit``."""
        target = self.folder.fresh(f"{WRITE_COLUMN}=w")
        writer = df.write.format(self._format).options(**FORMAT_OPTIONS[self._format])
        writer.save(target.path, partitionBy=self._partition_by or None)
        return target.name.partition("=")[2]

    def commit(
        self,
        writes: dict[str, dict],
        schema: StructType | None = None,
        step: Step | None = None,
    ) -> None:
        """Commit a new version containing exactly these writes. Fails if another writer committed concurrently."""
        manifest = _Manifest(
            version=self._known.version + 1,
            schema=schema.toNullable().jsonValue() if schema else self._known.schema,
            writes=writes,
            last_steps=self._known.last_steps
            | ({step.writer: step.number} if step else {}),
            file_format=self._format,
        )
        self._manifests.publish(
            _file_name(manifest.version), json.dumps(asdict(manifest)).encode()
        )
        self._known = manifest

    def read(self) -> DataFrame:
        return self.read_writes(self.writes).drop(WRITE_COLUMN)

    def read_last_write(self) -> DataFrame:
        return self.read_writes(list(self.writes)[-1:]).drop(WRITE_COLUMN)

    def read_writes(self, write_ids: Iterable[str]) -> DataFrame:
        """Read the given writes, including the ``write_id`` partition column."""
        if not (paths := self.paths(write_ids)):
            raise FileNotFoundError(f"Nothing has been written to {self.folder}.")
        schema = self._schema().add(WRITE_COLUMN, "string")
        file_format = self._known.file_format
        reader = self.folder.spark.read.format(file_format).schema(schema)
        df = reader.options(
            basePath=self.folder.path, **FORMAT_OPTIONS[file_format]
        ).load(paths)
        # Restore the column order, since Spark puts partition columns last.
        return df if df.columns == schema.names else df.select(schema.names)

    def paths(self, write_ids: Iterable[str]) -> list[str]:
        return [
            (self.folder / f"{WRITE_COLUMN}={write_id}").path for write_id in write_ids
        ]

    def tidy(self, compact_fn: Callable[[list[str], int], None] | None = None) -> None:
        """Run tiered compaction: once a level has enough writes, merge them into one write at the next level.

        This limits the number of writes while rewriting each row only a few times. ``compact_fn`` commits
        the given writes as a single write at the given level; the default keeps all their rows.
        """
        for level in itertools.count():
            write_ids = [
                write_id
                for write_id, metadata in self.writes.items()
                if metadata.get("level", 0) == level
            ]
            if len(write_ids) < settings.OPEN_WRITES.of(self.folder.spark):
                return
            (compact_fn or self._concatenate)(write_ids, level + 1)

    def purge(self) -> list[str]:
        """Delete this run's replaced and failed writes, and return the paths of those left by earlier runs.

        Directories from earlier runs are never deleted here; that is left to the owner's retention job.
        """
        active_paths = set(self.paths(self.writes))
        folders = [
            self.folder / name for name in self.folder.names(f"{WRITE_COLUMN}=*")
        ]
        return [
            folder.path
            for folder in folders
            if folder.path not in active_paths and not folder.discard()
        ]

    def _concatenate(self, write_ids: list[str], level: int) -> None:
        other_writes = {
            write_id: metadata
            for write_id, metadata in self.writes.items()
            if write_id not in write_ids
        }
        self.commit(
            other_writes
            | {
                self.stage(self.read_writes(write_ids).drop(WRITE_COLUMN)): {
                    "level": level
                }
            }
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(self._known.schema)

    def _newest(self) -> _Manifest:
        """Find the latest manifest by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._manifests.holds(_file_name(version))

        latest_version, stride = self._known.version, 1
        while not is_missing(latest_version + stride):
            latest_version = latest_version + stride
            stride = stride * 2
        latest_version += bisect.bisect_left(
            range(latest_version + 1, latest_version + stride), True, key=is_missing
        )
        if latest_version > self._known.version:
            self._known = self._manifest(latest_version)
        return self._known

    def _manifest(self, version: int) -> _Manifest:
        return _Manifest(**json.loads(self._manifests.read(_file_name(version))))


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
