"""SparkSession setup and helpers for running jobs."""

import contextvars
import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from rowlore.sources.files import Folder

# Performance tuning settings. None of them affects job results.
TUNING = {
    # Small batches fit in the CPU cache. Large batches sent in both directions can also overrun the
    # socket to a Python worker, which hangs the task indefinitely on some Linux kernels.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # The JVM won't JIT-compile methods above this size, and generated code for a wide row image exceeds it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Lets each task prune its rows to the top k before a shuffle, even for searches with the largest k.
    "spark.sql.optimizer.windowGroupLimitThreshold": "50000",
    # Lets adaptive query execution size the partitions of cached data.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Rows are cached for only one batch, so compression isn't worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # A megabyte of shuffled sentences takes minutes of model inference, so allow smaller partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Spark estimates table size from file size, and would otherwise broadcast large but well-compressed tables.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Unlike the legacy default, this encoding has the statistics needed for data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # One micro-batch needs more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "3000",
}

_shipped = weakref.WeakSet()
_ship_lock = threading.Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. Jobs return the same results in any other session."""
    builder = SparkSession.builder.appName("rowlore").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_session(spark: SparkSession) -> None:
    """Apply the ``TUNING`` settings that aren't already set on the session."""
    for key, value in TUNING.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        folder = Folder.scratch(spark, "code")
        archive_name = f"rowlore-{folder.name}.zip"
        folder.publish(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile((folder / archive_name).uri)
        _shipped.add(spark.sparkContext)


def _iter_source_files(
    package: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for item in package.iterdir():
        if item.is_dir():
            yield from _iter_source_files(item, f"{prefix}/{item.name}")
        elif item.name.endswith(".py"):
            yield f"{prefix}/{item.name}", item.read_bytes()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
