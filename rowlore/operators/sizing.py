"""Utilities for estimating and measuring DataFrame size to choose an execution strategy.

Estimates do not trigger a Spark job and are only used to choose between equally safe plans. Data is
always measured before it is broadcast or collected.
"""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, octet_length

from rowlore import settings
from rowlore.sources.files import materialized, scratch_scope

# Per-row overhead in a join's hash table: a copy of the key, pointers and empty slots.
_HASH_ENTRY_BYTES = 80

# Typical ratio of uncompressed data size to file size.
_TYPICAL_COMPRESSION_RATIO = 4

# Estimates above this threshold indicate a source of unknown size.
_MAX_KNOWN_BYTES = 2**56
_MAX_PARTITIONS = 2**16

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Per-session stack of config snapshots, one per active ``bounded_shuffles`` block. The first is the original config.
_saved_settings: dict[SparkSession, list[dict[str, str | None]]] = {}
_settings_lock = threading.Lock()


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source files. A source of unknown size yields a very large value."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    estimated_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return int(
        estimated_bytes
        / float(rows.sparkSession.conf.get("spark.sql.sources.fileCompressionFactor"))
    )


def measure_bytes(rows: DataFrame) -> int:
    """Return the larger of ``input_bytes`` and the measured data size at a typical compression ratio.

    File size understates highly compressible data, so this runs a Spark job. Sources of unknown size are not scanned.
    """
    if (estimated_bytes := input_bytes(rows)) > _MAX_KNOWN_BYTES:
        return estimated_bytes
    return max(
        estimated_bytes,
        _total_bytes(rows, 8 * len(rows.columns)) // _TYPICAL_COMPRESSION_RATIO,
    )


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def estimate_hash_row_bytes(num_columns: int) -> int:
    """Estimate the memory per row in a broadcast hash table, excluding string and array contents."""
    return _HASH_ENTRY_BYTES + 8 + 8 * num_columns


def fits_broadcast(rows: DataFrame) -> bool:
    """Run a job to check whether a hash table of the rows (scalars and numeric arrays) fits the broadcast limit."""
    return _total_bytes(
        rows, estimate_hash_row_bytes(len(rows.columns))
    ) <= settings.BROADCAST_BYTES.of(rows.sparkSession)


def _total_bytes(rows: DataFrame, fixed_row_bytes: int) -> int:
    """Sum the sizes of all string, binary and numeric array values, plus ``fixed_row_bytes`` per row."""
    lengths = [
        octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    lengths += [
        16 + 8 * array_size(name).cast("bigint")
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = sum(
        (coalesce(length, lit(0)) for length in lengths),
        lit(fixed_row_bytes).cast("bigint"),
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def collect_if_within_limit(rows: DataFrame, limit: int) -> pa.Table | None:
    """Collect to an Arrow table, or return None if the row count exceeds ``limit``. Fetches at most ``limit + 1`` rows."""
    table = rows.limit(limit + 1).toArrow()
    return table if len(table) <= limit else None


def repartition_across_cores(
    rows: DataFrame, *keys: str, bytes_per_task: int, unless_per_core: int = 4 * 2**20
) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row processing.

    Spark sizes tasks by bytes read, so a few small files would leave most cores idle. An input with
    at least ``unless_per_core`` bytes per core already has enough parallelism and is not shuffled.
    """
    estimated_bytes = input_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, estimated_bytes // bytes_per_task)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > 1 and estimated_bytes < num_cores * unless_per_core
        else rows
    )


def repartition_by_size(
    rows: DataFrame, size: int, *, least_bytes: int, most_bytes: int
) -> DataFrame:
    """Repartition round-robin across cores, splitting ``size`` bytes into partitions of at most ``most_bytes``.

    Intended for data that will expand significantly before being sorted or cached. Smaller file splits do not help,
    because a Parquet row group cannot be split. Sources of unknown size, such as message brokers, keep their partitioning.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(size / most_bytes)
    num_partitions = max(
        min_partitions,
        min(num_cores * math.ceil(min_partitions / num_cores), size // least_bytes),
    )
    return (
        rows.repartition(min(num_partitions, _MAX_PARTITIONS))
        if num_partitions > 1 and size <= _MAX_KNOWN_BYTES
        else rows
    )


def estimate_sort_partitions(*sides: DataFrame, size: int | None = None) -> int | None:
    """Return the shuffle partition count needed to sort within ``SORT_BYTES`` per task, or None if the session has enough.

    Adaptive query execution coalesces small partitions, but does not split those of an aggregation or a full outer join.
    Sources of unknown size are ignored. Pass the result of ``measure_bytes`` as ``size`` to override the file size estimate.
    """
    spark = sides[0].sparkSession
    input_sizes = map(input_bytes, sides) if size is None else [size]
    known_bytes = sum(
        input_size for input_size in input_sizes if input_size <= _MAX_KNOWN_BYTES
    )
    required_partitions = min(
        math.ceil(known_bytes / settings.SORT_BYTES.of(spark)), _MAX_PARTITIONS
    )
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    return (
        required_partitions
        if required_partitions
        > int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


@contextmanager
def bounded_shuffles(*sides: DataFrame, size: int | None = None) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to bound partition size for actions on these inputs.

    Unlike a repartition, this adds no shuffle and preserves map-side aggregation, so a hot key stays
    distributed across tasks. The original session config is restored when its last active block exits.
    """
    spark = sides[0].sparkSession
    with _settings_lock:
        conf_stack = _saved_settings.setdefault(spark, [])
        conf_stack.append(
            {
                key: spark.conf.get(key, None)
                for key in (_INITIAL_PARTITIONS_KEY, _ADVISORY_PARTITION_SIZE_KEY)
            }
        )
    try:
        with _settings_lock:
            if num_partitions := estimate_sort_partitions(*sides, size=size):
                spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)
                spark.conf.set(
                    _ADVISORY_PARTITION_SIZE_KEY,
                    conf_stack[0][_ADVISORY_PARTITION_SIZE_KEY]
                    or settings.SORT_BYTES.of(spark),
                )
        yield
    finally:
        with _settings_lock:
            saved_conf = conf_stack.pop()
            if not conf_stack:
                del _saved_settings[spark]
                for key, value in saved_conf.items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame once for reuse by the actions in the block.

    Caching preserves lineage, so partitions can be recomputed after executor loss. Inputs too large
    to cache in executor memory and on local disk are written to a scratch table instead.
    """
    if input_bytes(rows) > settings.CACHE_BYTES.of(rows.sparkSession):
        with scratch_scope():
            yield materialized(rows)
        return
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
