"""Merge-on-read tables that store row versions and expose one current row per key.

Every version has an ``op`` and a source ordering: ``position`` (a log position, offset or call
number) and ``tiebreak``. A table reads as if its versions had been applied in that order:

* ``add`` inserts the row only if its key does not exist at that point,
* ``upsert`` inserts or fully replaces it,
* ``delete`` removes it and leaves a tombstone.

Arrival order does not matter. A write from a source therefore never has to read existing data, its
cost depends only on its own size, and late or replayed batches are safe.
"""

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from rowlore.operators.ranking import first_per_key, last_per_key
from rowlore.operators.sizing import (
    bounded_shuffles,
    input_bytes,
    is_auto_broadcastable,
    measure_bytes,
)
from rowlore.operators.skew import lookup_join, measured_join
from rowlore.sources.files import Folder, materialized
from rowlore.sources.output import WRITE_COLUMN, OutputTable, Step

ADD, UPSERT, DELETE = OPS = ("add", "upsert", "delete")
VERSION_COLUMNS = ["op", "position", "tiebreak"]

# Later writes are applied as patches to the base write while they are at most this fraction of the total size.
_PATCH_FRACTION = 0.1


def _is_op(op: str) -> Column:
    return col("op") == op


def _version_order() -> Column:
    """Return the version sort key. A tombstone sorts directly after the version with the same position."""
    return struct("position", "tiebreak", _is_op(DELETE).alias("is_marker"))


def resolve_versions(
    versions: DataFrame, keys: Sequence[str], ops: Collection[str] = OPS
) -> DataFrame:
    """Return the current version of each key, which may be a tombstone.

    ``ops`` lists the operation types that may occur. Only a mix of adds and deletes needs a join.
    """
    if ADD not in ops:
        return last_per_key(versions, keys, _version_order())
    if set(ops) == {ADD}:
        return first_per_key(versions, keys, "position", "tiebreak")
    if DELETE in ops:
        versions = drop_before_barriers(versions, versions.filter(_is_op(DELETE)), keys)
    # Precedence since the last delete: the latest upsert, then the earliest add, then the tombstone itself.
    reversed_add_order = [
        expr(f"IF(op = '{ADD}', ~{name}, {name})") for name in ("position", "tiebreak")
    ]
    return last_per_key(
        versions, keys, _is_op(UPSERT), _is_op(ADD), *reversed_add_order
    )


def drop_before_barriers(
    versions: DataFrame, barriers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop versions older than their key's latest barrier, such as a delete."""
    latest_barriers = barriers.groupBy(*keys).agg(
        F.max(_version_order()).alias("_barrier")
    )
    joined = measured_join(
        versions, latest_barriers, keys, "left", spread_by=["position"]
    )
    return joined.filter(
        isnull("_barrier") | (_version_order() >= col("_barrier"))
    ).drop("_barrier")


class KeyedTable:
    """An output table that stores row versions by key.

    ``position`` and ``tiebreak`` are optional. A row without a position takes effect immediately: it is
    ordered just after all existing versions of its key, so only a later source change supersedes it.
    """

    def __init__(self, folder: Folder, keys: Sequence[str]):
        self.table = OutputTable(folder)
        self.keys = list(keys)
        self.spark = folder.spark

    def load(self, rows: DataFrame, step: Step | None = None) -> None:
        """Overwrite the table without a shuffle. The rows must already have unique keys."""
        if not self.table.has_done(step):
            versions = self._arranged(
                self._completed(self._as_versions(rows, lit(UPSERT)))
            )
            self.table.replace(
                versions,
                step,
                _build_write_metadata([UPSERT], _has_positions(rows), level=None),
            )

    def insert(self, rows: DataFrame, step: Step | None = None) -> None:
        """Insert rows. An existing key keeps its first value."""
        versions = resolve_versions(self._as_versions(rows, lit(ADD)), self.keys, [ADD])
        self._append(versions, step, _build_write_metadata([ADD], _has_positions(rows)))

    def merge(self, rows: DataFrame, step: Step | None = None) -> None:
        """Upsert rows and delete those flagged ``deleted``. The latest change per key wins."""
        versions, ops = self._as_changes(rows)
        self._append(
            resolve_versions(versions, self.keys, ops),
            step,
            _build_write_metadata(ops, _has_positions(rows)),
        )

    def put(self, rows: DataFrame, step: Step | None = None) -> None:
        """Like ``merge``, but without the deduplication shuffle. The rows must already have unique keys."""
        versions, ops = self._as_changes(rows)
        self._append(versions, step, _build_write_metadata(ops, _has_positions(rows)))

    def apply(
        self, changes: DataFrame, step: Step | None = None, ops: Sequence[str] = OPS
    ) -> None:
        """Apply a mix of the operation types in ``ops``, identified by the ``op`` column.

        Upserts and deletes are deduplicated to the latest per key. All adds are kept, because a
        late-arriving delete may fall between any two of them.
        """
        versions = self._as_versions(changes, col("op")).withColumn(
            "_add", when(_is_op(ADD), _version_order())
        )
        deduplicated = last_per_key(
            versions, [*self.keys, "_add"], _version_order()
        ).drop("_add")
        self._append(
            deduplicated,
            step,
            _build_write_metadata(ops, _has_positions(changes), distinct=False),
        )

    def delete(self, keys_to_delete: DataFrame) -> None:
        """Delete the rows with these keys, regardless of position. Missing keys are ignored."""
        if not self.table.exists:
            return
        stored = self.table.read()
        keys_to_delete = keys_to_delete.select(self.keys).distinct()
        versions = stored.select(*self.keys, *VERSION_COLUMNS)
        matched = measured_join(
            versions, keys_to_delete, self.keys, "left_semi", spread_by=["position"]
        )
        tombstones = (
            last_per_key(matched, self.keys, _version_order())
            .filter(~_is_op(DELETE))
            .withColumn("op", lit(DELETE))
        )
        metadata = _build_write_metadata([DELETE], self._holds_positions())
        self.table.append(
            stored.limit(0).unionByName(tombstones, allowMissingColumns=True),
            facts=metadata,
        )

    def rows(self, *columns: str) -> DataFrame:
        """Return the current rows with their keys and the given columns, or all columns if none are given."""
        current = self.latest(*columns).filter(~_is_op(DELETE))
        return (
            current.select(*dict.fromkeys([*self.keys, *columns]))
            if columns
            else current
        )

    def latest(self, *columns: str) -> DataFrame:
        """Like ``rows``, but including tombstones and the version columns."""
        return self._resolved(list(self.table.writes), columns)

    def bounded_reads(self, *columns: str) -> AbstractContextManager:
        """Return a context that bounds shuffle partition size for these columns, if a key may have multiple versions."""
        writes = self.table.writes
        if len(writes) <= 1 and all(
            metadata["distinct"] for metadata in writes.values()
        ):
            return nullcontext()
        versions = self.table.read().select(*self.keys, *VERSION_COLUMNS, *columns)
        return bounded_shuffles(versions, size=measure_bytes(versions))

    def changed_since(self, version: int, *columns: str) -> DataFrame:
        """Return the current row, or a row flagged ``deleted``, for each key written after the given commit.

        A late-arriving older write re-emits the newer row, so it never reverts a replica to stale data.
        """
        versions = self.table.read().select(*self.keys, *VERSION_COLUMNS, *columns)
        if len(recent_writes := self.table.writes_since(version)) < len(
            self.table.writes
        ):
            changed_keys = (
                self.table.read_writes(recent_writes).select(self.keys).distinct()
            )
            versions = measured_join(
                versions, changed_keys, self.keys, "left_semi", spread_by=["position"]
            )
        return (
            resolve_versions(versions, self.keys, self._ops())
            .withColumn("deleted", _is_op(DELETE))
            .drop(*VERSION_COLUMNS)
        )

    def compact(self) -> None:
        """Rewrite the table with only the versions needed for reads and later replays.

        Tombstones are retained so that replaying an old write can't restore a deleted row. Readers keep
        seeing the old writes until the new one is committed.
        """
        writes = self.table.writes
        if len(writes) > 1 or not all(
            metadata["distinct"] for metadata in writes.values()
        ):
            self._fold(list(writes), level=None)

    def tidy(self) -> None:
        """Incrementally compact a stream's writes to limit their number, dropping superseded versions."""
        self.table.tidy(self._fold)

    def _completed(self, versions: DataFrame) -> DataFrame:
        """Subclass hook: add expensive columns after the batch has been deduplicated."""
        return versions

    def _arranged(self, versions: DataFrame) -> DataFrame:
        """Subclass hook: set the physical layout of the versions before writing."""
        return versions

    def _as_versions(self, rows: DataFrame, op: Column) -> DataFrame:
        if _has_positions(rows):
            position = col("position")
            tiebreak = col("tiebreak") if "tiebreak" in rows.columns else lit(0)
        else:
            position = lit(0)
            tiebreak = lit(self.table.version - 2**31)
        version_columns = {
            "op": op,
            "position": position.cast("bigint"),
            "tiebreak": tiebreak.cast("int"),
        }
        return rows.withColumns(version_columns).drop("deleted")

    def _as_changes(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        if "deleted" in rows.columns:
            return self._as_versions(
                rows, when(col("deleted"), DELETE).otherwise(UPSERT)
            ), [UPSERT, DELETE]
        return self._as_versions(rows, lit(UPSERT)), [UPSERT]

    def _append(self, versions: DataFrame, step: Step | None, metadata: dict) -> None:
        if not self.table.has_done(step):
            if not metadata["positions"] and self._holds_positions():
                versions = self._on_top(versions)
                metadata = metadata | {"positions": True}
            self.table.append(self._arranged(self._completed(versions)), step, metadata)

    def _on_top(self, versions: DataFrame) -> DataFrame:
        """Order each version just after those stored for its key. Keys with no source position use write order."""
        max_positions = (
            self.table.read()
            .groupBy(self.keys)
            .agg(F.max(struct("position", "tiebreak")).alias("_top"))
        )
        order_columns = {
            "position": coalesce("_top.position", "position"),
            "tiebreak": coalesce(col("_top.tiebreak") + 1, "tiebreak"),
        }
        return (
            lookup_join(versions, max_positions, self.keys, spread_by=self.keys)
            .withColumns(order_columns)
            .drop("_top")
        )

    def _holds_positions(self) -> bool:
        return any(
            metadata.get("positions", True) for metadata in self.table.writes.values()
        )

    def _ops(self) -> list[str]:
        return [
            op
            for op in OPS
            if any(op in metadata["ops"] for metadata in self.table.writes.values())
        ]

    def _resolved(
        self, write_names: list[str], columns: Sequence[str] = ()
    ) -> DataFrame:
        version_key = [*self.keys, *VERSION_COLUMNS, WRITE_COLUMN]
        versions = self.table.read_writes(write_names)
        if columns:
            versions = versions.select(*dict.fromkeys([*version_key, *columns]))
        base_is_distinct = self.table.writes[write_names[0]]["distinct"]
        if base_is_distinct and len(write_names) == 1:
            return versions.drop(WRITE_COLUMN)
        if base_is_distinct and not is_auto_broadcastable(versions):
            patches = self.table.read_writes(write_names[1:])
            if input_bytes(patches) <= _PATCH_FRACTION * input_bytes(versions):
                return self._patched(versions, patches, version_key).drop(WRITE_COLUMN)
        return resolve_versions(versions.drop(WRITE_COLUMN), self.keys, self._ops())

    def _patched(
        self, versions: DataFrame, patches: DataFrame, version_key: list[str]
    ) -> DataFrame:
        """Resolve patched keys on a narrow projection and drop superseded versions, to avoid shuffling wide rows."""
        changed_keys = patches.select(self.keys).distinct()
        candidates = measured_join(
            versions.select(version_key),
            changed_keys,
            self.keys,
            "left_semi",
            spread_by=["position"],
        )
        candidates = materialized(candidates)
        superseded = candidates.join(
            resolve_versions(candidates, self.keys, self._ops()),
            version_key,
            "left_anti",
        )
        return measured_join(
            versions, superseded, version_key, "left_anti", spread_by=["position"]
        )

    def _fold(self, write_names: list[str], level: int | None) -> None:
        ops = self._ops()
        has_positions = self._holds_positions()
        resolved = self._resolved(write_names)
        writes = {
            name: metadata
            for name, metadata in self.table.writes.items()
            if name not in write_names
        }
        main_write = self.table.stage(self._arranged(resolved))
        writes[main_write] = _build_write_metadata(ops, has_positions, level=level)
        if ADD in ops and DELETE in ops:
            # A late-arriving delete can make an ignored add take effect, so retain those adds in a separate write.
            version_key = [*self.keys, *VERSION_COLUMNS]
            versions = self.table.read_writes(write_names).drop(WRITE_COLUMN)
            candidates = drop_before_barriers(
                versions, versions.filter(~_is_op(ADD)), self.keys
            )
            pending_adds = candidates.join(
                self.table.read_writes([main_write]), version_key, "left_anti"
            ).dropDuplicates(version_key)
            side_write = self.table.stage(pending_adds)
            if not self.table.read_writes([side_write]).isEmpty():
                writes[side_write] = _build_write_metadata(
                    ops, has_positions, distinct=False
                )
        self.table.commit(writes)


def _has_positions(rows: DataFrame) -> bool:
    return "position" in rows.columns


def _build_write_metadata(
    ops: Sequence[str],
    has_positions: bool,
    distinct: bool = True,
    level: int | None = 0,
) -> dict:
    """Build the metadata recorded for a write.

    Args:
        ops: the operation types in the write.
        has_positions: whether its versions carry source positions.
        distinct: whether it has one version per key.
        level: its compaction level. A full-table write has no level, so that ``tidy`` never rewrites it.
    """
    return {
        "ops": list(ops),
        "positions": has_positions,
        "distinct": distinct,
        "level": level,
    }
